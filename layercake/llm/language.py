"""Identify the language of documents with a bidirectional recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm.common import let

#: Texts are read in segments of this many bytes; both directions start afresh in each.
SEGMENT = 96
#: Labelled documents per language that the network learns from, unless told otherwise.
SAMPLE_PER_LANGUAGE = 1000
#: Longest text, in bytes, that is learned from as a whole, unless told otherwise. A longer one gives as many bytes in
#: ``PIECES`` pieces, one from a random place in each of as many equal parts.
TEXT_BYTES = 20_000
PIECES = 20
#: Stands for no byte: it leaves the state of the network as it is.
PAD = 256
UNKNOWN = "und"


@dataclass
class Network:
    """Per direction, ``bytes_`` (3H x 257) maps a byte and ``state`` (3H x H) the previous state to the
    update gate, reset gate and candidate; ``labels`` (C x 2H) and ``bias`` turn both states of a
    position into scores of the languages."""

    languages: list[str]
    bytes_: list[np.ndarray]
    state: list[np.ndarray]
    labels: np.ndarray
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [*self.bytes_, *self.state, self.labels, self.bias]


def _gate(a: np.ndarray) -> np.ndarray:
    """0 to 1 like a sigmoid, in straight lines: several times faster over every byte of a corpus."""
    np.maximum(a, 0, out=a)
    return np.minimum(a, 1, out=a)


def _slope(gate: np.ndarray) -> np.ndarray:
    """Derivative of :func:`_gate` where it returned ``gate``."""
    return (gate > 0) & (gate < 1)


def _squash(a: np.ndarray) -> np.ndarray:
    """-1 to 1 like a hyperbolic tangent, without exponentials."""
    return a / (np.abs(a) + 1)


def _read(w: np.ndarray, u: np.ndarray, text: np.ndarray, steps: list[tuple] | None = None) -> np.ndarray:
    """States after each of T bytes of B segments: ``text`` is T x B, the result T x H x B."""
    hidden = u.shape[1]
    h = np.zeros((hidden, text.shape[1]), np.float32)
    out = np.empty((len(text), *h.shape), np.float32)
    for t, x in enumerate(text):
        from_byte, from_state = w.take(x, axis=1, mode="clip"), u @ h
        gates = _gate(from_byte[: 2 * hidden] + from_state[: 2 * hidden])
        update, reset = gates[:hidden], gates[hidden:]
        candidate = _squash(from_byte[2 * hidden :] + reset * from_state[2 * hidden :])
        if steps is not None:
            steps.append((x, h, update, reset, candidate, from_state[2 * hidden :]))
        h = np.add(candidate, update * (h - candidate), out=out[t])
    return out


def _unread(u: np.ndarray, steps: list[tuple], error: np.ndarray, w_grad: np.ndarray, u_grad: np.ndarray) -> None:
    """Backpropagation through time: adds the gradients of :func:`_read` for ``error`` at each state."""
    later = np.zeros_like(error[0])
    for (x, h, update, reset, candidate, recalled), now in zip(reversed(steps), error[::-1], strict=True):
        d = later + now
        d_candidate = d * (1 - update) * (1 - np.abs(candidate)) ** 2
        d_update = d * (h - candidate) * _slope(update)
        d_reset = d_candidate * recalled * _slope(reset)
        into_state = np.concatenate([d_update, d_reset, d_candidate * reset])
        u_grad += into_state @ h.T
        np.add.at(w_grad.T, x, np.concatenate([d_update, d_reset, d_candidate]).T)
        later = d * update + u.T @ into_state


def label_positions(net: Network, text: np.ndarray) -> np.ndarray:
    """Language probabilities (C x T x B) of every byte of B segments (T x B)."""
    ahead = _read(net.bytes_[0], net.state[0], text)
    back = _read(net.bytes_[1], net.state[1], text[::-1])[::-1]
    both = np.concatenate([ahead, back], axis=1).transpose(1, 0, 2).reshape(2 * ahead.shape[1], -1)
    scores = net.labels @ both + net.bias
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores.reshape(len(scores), *text.shape)


def _pad_never_updates(net: Network) -> None:
    hidden = net.state[0].shape[1]
    for w in net.bytes_:
        w[:, PAD] = 0
        w[:hidden, PAD] = 60


def train(texts: list[bytes], languages: list[str], hidden: int = 8, rounds: int = 350, batch: int = 256, seed: int = 0) -> Network:
    """Fit a network to labelled texts by gradient descent (Adam); every language weighs the same."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    members = [[t for t, lang in zip(texts, languages, strict=True) if lang == name and t] for name in names]
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = Network(names, [draw(3 * hidden, 257) for _ in "fb"], [draw(3 * hidden, hidden) for _ in "fb"],
                  draw(len(names), 2 * hidden), np.zeros((len(names), 1), np.float32))
    for p in (*net.bytes_, *net.state):
        p[: 2 * hidden] *= 0.25
    for w in net.bytes_:
        w[: 2 * hidden] += 0.5
    _pad_never_updates(net)
    able = [i for i, m in enumerate(members) if m]
    mean, square = [np.zeros_like(p) for p in net.weights()], [np.zeros_like(p) for p in net.weights()]
    for n in range(1, rounds + 1 if able else 0):
        target = rng.choice(able, batch)
        text = np.full((SEGMENT // 2, batch), PAD, np.int64)
        for b, lang in enumerate(target):
            whole = members[lang][rng.integers(len(members[lang]))]
            at = rng.integers(max(1, len(whole) - SEGMENT // 2 + 1))
            piece = np.frombuffer(whole[at : at + SEGMENT // 2], np.uint8)
            text[: len(piece), b] = piece
        grads = _gradients(net, text, target)
        rate = 0.01 * min(1.0, 2 * (1 - n / (rounds + 1)))
        for p, g, m, s in zip(net.weights(), grads, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9**n)) / (np.sqrt(s / (1 - 0.99**n)) + 1e-8)
        _pad_never_updates(net)
    return net


def _gradients(net: Network, text: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy of every position, in the order of ``weights``."""
    steps: tuple[list, list] = ([], [])
    ahead = _read(net.bytes_[0], net.state[0], text, steps[0])
    back = _read(net.bytes_[1], net.state[1], text[::-1], steps[1])[::-1]
    both = np.concatenate([ahead, back], axis=1)  # T x 2H x B
    scores = np.einsum("ch,thb->tcb", net.labels, both) + net.bias
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    error = scores / scores.sum(axis=1, keepdims=True)
    error[:, target, np.arange(len(target))] -= 1
    filled = text != PAD
    error *= (filled / max(1, filled.sum()))[:, None, :]
    error = error.astype(np.float32)
    into = np.einsum("ch,tcb->thb", net.labels, error)
    hidden = net.state[0].shape[1]
    w = [np.zeros_like(p) for p in net.bytes_]
    u = [np.zeros_like(p) for p in net.state]
    _unread(net.state[0], steps[0], into[:, :hidden], w[0], u[0])
    _unread(net.state[1], steps[1], into[::-1, hidden:], w[1], u[1])
    return [*w, *u, np.einsum("tcb,thb->ch", error, both), error.sum(axis=(0, 2))[:, None]]


def pooled(net: Network, texts: pa.Array, at_once: int = 1024) -> np.ndarray:
    """Mean language probabilities over all bytes of each text (rows: texts); zeros if it has none."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    sizes = np.where(texts.is_null().to_numpy(zero_copy_only=False), 0, np.diff(offsets))
    pieces = -(-sizes // SEGMENT)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts, lengths = offsets[owner] + nth * SEGMENT, np.minimum(SEGMENT, sizes[owner] - nth * SEGMENT)
    sums = np.zeros((len(sizes), len(net.languages)))
    order = np.argsort(lengths, kind="stable") if net.languages else []  # short pieces together: little padding
    for i in range(0, len(order), at_once):
        some = order[i : i + at_once]
        longest = int(lengths[some].max())
        step = np.arange(longest)[:, None]
        filled = step < lengths[some]
        text = np.where(filled, data[np.minimum(starts[some] + step, len(data) - 1)], PAD)
        np.add.at(sums, owner[some], np.einsum("ctb,tb->bc", label_positions(net, text), filled.astype(np.float32)))
    return sums / np.maximum(sizes, 1)[:, None]


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _excerpt(text: Column, seed: Column, longest: int) -> Column:
    """The bytes of a text, cut down to ``longest`` by pieces from all over it."""
    size = longest // PIECES

    def piece(data: Column, n: int) -> Column:
        start, stop = (F.floor(F.octet_length(data).cast("long") * i / PIECES) for i in (n, n + 1))
        return F.substring(data, (start + F.pmod(F.xxhash64(seed, F.lit(n)), stop - start - size + 1) + 1).cast("int"), size)

    return let(F.encode(text, "UTF-8"), lambda data: F.when(F.octet_length(data) <= longest, data).otherwise(
        F.concat(*[piece(data, n) for n in range(PIECES)])))


def sample_languages(docs: DataFrame, per_language: int, longest: int, text: str = "text", lang: str = "lang", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``lang``, ``text`` (bytes) and ``rank`` of at most ``per_language`` documents of each language.

    Documents are ranked by a hash. Only hashes below a limit, which leaves about twice as many as
    wanted, are shuffled with their texts; so what reaches one task does not grow with the input.
    Repeated rows count as one.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(F.lit(seed), key, text).alias("pick")).where(
        "length(text) > 0").where(F.col("lang") != UNKNOWN)
    # The hash spreads evenly over all longs: its place in that range lies between 0 and 1.
    place = F.col("pick") / F.lit(2.0**64) + 0.5
    share = rows.groupBy("lang").agg((F.lit(2.0 * per_language + 50) / F.approx_count_distinct("pick")).alias("share"))
    few = rows.join(share, "lang").where(place <= F.col("share")).select("lang", "pick", _excerpt(F.col("text"), F.col("pick"), longest).alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    return few.groupBy("lang", "pick").agg(F.min("text").alias("text")).select("lang", "text", rank.alias("rank")).where(F.col("rank") <= per_language)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", seed: int = 0,
                    per_language: int = SAMPLE_PER_LANGUAGE, longest: int = TEXT_BYTES) -> Network:
    """Train on at most ``per_language`` documents of each language, picked by a hash.

    Rows without a text or language, or labelled ``und``, are not used. Pieces drawn at random from each
    sampled text teach the network; texts over ``longest`` bytes are first cut down to that, evenly over their
    length. A table without labelled texts gives a network that knows no language. Repeated rows teach once.
    """
    rows = sample_languages(docs, per_language, longest, text, lang, key, seed).collect()
    rows.sort(key=lambda r: (r["lang"], r["rank"]))
    return train([bytes(r["text"]) for r in rows], [r["lang"] for r in rows], seed=seed)


def predict_languages(docs: DataFrame, net: Network, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the mean probability of that language over the text's bytes).

    The network labels every position of the whole text. A text that is NULL or has no letter
    gets ``und`` with score 0, as does every text if the network knows no language. Input
    columns named like an output are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(text).alias("text"), has_letter(F.col(text)).alias("letters"))
    names = pa.array([*net.languages, UNKNOWN])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch["letters"].to_numpy(zero_copy_only=False) & bool(net.languages)
            shares = np.hstack([pooled(net, batch["text"]), np.zeros((batch.num_rows, 1))])
            best = np.where(known, shares.argmax(axis=1), len(net.languages))
            score = np.clip(shares[np.arange(len(best)), best], 0, 1)
            yield pa.RecordBatch.from_arrays([batch["row"], names.take(pa.array(best)), pa.array(score)], ["row", "lang_pred", "score"])

    schema = rows.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(label, schema).select("row.*", "lang_pred", "score")
