"""Score documents with a backoff language model learned from the corpus itself."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm.common import with_outputs
from layercake.llm.counts import COUNTS, counted, in_order_of, sum_over_parts

#: Text bytes that are scored together; the part of the model they need fits one task.
PART_BYTES = 12_000_000
#: Text bytes that are split into words at a time, whole texts at least.
SPLIT_BYTES = 1_000_000
#: Ranges of hashes for each part; the counts of one range are summed by one task.
RANGES_PER_PART = 2
#: Weight, in observations, of the word's overall frequency when it follows a given word.
PRIOR = 50.0
START, END = 1, 2


@dataclass
class Tokens:
    """The tokens of some documents: distinct words by hash, and each text as numbers of words."""

    words: np.ndarray  # hashes; the first two are the start and the end of a text
    ids: np.ndarray
    sizes: np.ndarray  # tokens of each text, its end included

    def previous(self) -> np.ndarray:
        """The word before each token; the start of the text before its first."""
        before = np.roll(self.ids, 1)
        before[np.cumsum(self.sizes) - self.sizes] = 0
        return before


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, every token's place among them, and the words of each text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    flat, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    filled = pc.not_equal(flat, "")
    coded = flat.filter(filled).dictionary_encode()
    # Spellings that differ in case get one hash here.
    spelled = pc.ascii_lower(coded.dictionary).cast(pa.large_binary())
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in spelled.to_pylist()), np.uint64, len(spelled))
    return hashes, coded.indices.to_numpy(), np.bincount(owner.filter(filled).to_numpy(), minlength=len(texts))


def tokenize(texts: pa.Array) -> Tokens:
    """Lower-case A-Z, split at ASCII white space and add an end to each text (NULL: only the end).

    Texts are split a few at a time, because split words take several times the room of their text.
    """
    bytes_before = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) // SPLIT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(bytes_before)) + 1).tolist(), len(texts)]
    found = [_distinct_words(texts[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    words = np.unique(np.concatenate([hashes for hashes, _, _ in found]))
    sizes = np.concatenate([n for _, _, n in found]) + 1
    ids = np.ones(sizes.sum(), np.int64)
    inner = np.ones(len(ids), bool)
    inner[np.cumsum(sizes) - 1] = False
    ids[inner] = np.concatenate([np.searchsorted(words, hashes)[at] for hashes, at, _ in found]) + 2
    return Tokens(np.concatenate([np.array([START, END], np.uint64), words]), ids, sizes)


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) ^ second) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(31)


def _counts(tokens: Tokens, trains: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Training counts of each word, and the distinct pairs of words with theirs."""
    counted = np.repeat(trains, tokens.sizes)
    words = np.bincount(tokens.ids, counted, len(tokens.words)).astype(np.int64)
    words[0] = trains.sum()
    pairs, at = np.unique(tokens.previous() * len(tokens.words) + tokens.ids, return_inverse=True)
    first, second = np.divmod(pairs, len(tokens.words))
    return words, pairs, _pair_hash(tokens.words[first], tokens.words[second]), np.bincount(at, counted, len(pairs)).astype(np.int64)


@dataclass
class Frequencies:
    """Training totals: tokens, distinct tokens, and how many of those occur once and twice."""

    tokens: int
    distinct: int
    once: int
    twice: int

    def log_share(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability of words by count. Absolute discounting takes a little from every
        known word and gives it to the unknown word."""
        # The one more in the divisor keeps the discount below 1, so no known word loses all it has.
        discount = self.once / (self.once + 2 * self.twice + 1) if self.once else 0.5
        known = np.where(counts > 0, counts - discount, discount * max(1, self.distinct))
        return np.log10(known / max(1, self.tokens))


@dataclass
class BackoffAutomaton:
    """States are the last word read. An arc (state, word) is a pair seen in training; any other
    word takes the state's failure arc to the root, which has an arc for every word."""

    arcs: np.ndarray  # state * words + word, ascending
    weights: np.ndarray
    failure: np.ndarray
    root: np.ndarray

    def score(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Sum of the weights on the path of each text.

        All texts are read together from left to right, one word a step; those that have ended drop out.
        """
        order = np.argsort(-sizes, kind="stable")
        at, state, total = (np.cumsum(sizes) - sizes)[order], np.zeros(len(sizes), np.int64), np.zeros(len(sizes))
        reading = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), side="right")
        for step, n in enumerate(reading.tolist()):
            word, before = ids[at[:n] + step], state[:n]
            arc = before * len(self.root) + word
            found = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            total[:n] += np.where(self.arcs[found] == arc, self.weights[found], self.failure[before] + self.root[word])
            state[:n] = word
        scores = np.empty(len(sizes))
        scores[order] = total
        return scores


def build_automaton(words: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, total: Frequencies) -> BackoffAutomaton:
    """Smooth the counts: a word after a state has the state's own observations and ``PRIOR`` more
    that are distributed like the words overall."""
    share = total.log_share(words)
    seen = pair_counts > 0
    first, second = np.divmod(pairs[seen], len(words))
    weight = np.log10((pair_counts[seen] + PRIOR * 10 ** share[second]) / (words[first] + PRIOR))
    # The last arc leads nowhere, so that there is always one to compare with.
    return BackoffAutomaton(np.append(pairs[seen], -1 + 2**63), np.append(weight, 0.0), np.log10(PRIOR) - np.log10(words + PRIOR), share)


def score_documents(docs: DataFrame, trains: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` to every document.

    The model learns from the rows where ``trains`` is true. ``score`` is the log10 probability of
    the text and its end under a smoothed word-pair model; ``base_score`` uses word frequencies
    alone, each count raised by one half.

    Documents are dealt into parts of ``PART_BYTES``. Each part counts its words and pairs and sends
    them, by range of their hashes, to be summed over the corpus. Only the totals come back, in the
    same order. So a task holds exactly the states and arcs that its documents can reach, however
    large the model.

    NULL and empty texts consist of their end. Without training rows every word is unknown. Repeated
    rows count each time, texts may be of any length, an empty table gives an empty table, and input
    columns named like an output are replaced.
    """
    parts = 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // PART_BYTES
    part = F.pmod(F.xxhash64(key, F.length(text)), F.lit(parts)).cast("int")
    learns = F.coalesce(trains, F.lit(False))
    # Both steps that need the texts read these same rows, so the texts are shuffled once.
    rows = docs.select(part.alias("part"), learns.alias("trains"), F.struct("*").alias("row"))

    def count_words(batches):
        for batch in batches:
            tokens = tokenize(batch["text"])
            n = np.bincount(tokens.ids, minlength=len(tokens.words))
            yield pa.RecordBatch.from_arrays([pa.array(tokens.words[n > 0].view(np.int64)), pa.array(n[n > 0])], ["word", "n"])

    words = docs.where(learns).select(F.col(text).alias("text")).mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total = Frequencies(*(int(v or 0) for v in words.agg(
        F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()))

    def count_grams(group: pa.Table) -> pa.Table:
        tokens = tokenize(group["row"].combine_chunks().field(text))
        words, _, pairs, pair_counts = _counts(tokens, group["trains"].to_numpy())
        grams, n = np.concatenate([tokens.words, pairs]), np.concatenate([words, pair_counts])
        return counted(grams, n, group["part"][0].as_py(), parts * RANGES_PER_PART)

    totals = sum_over_parts(rows.groupBy("part").applyInArrow(count_grams, COUNTS))

    def score(group: pa.Table, totals: pa.Table) -> pa.Table:
        tokens = tokenize(group["row"].combine_chunks().field(text))
        words, pairs, pair_hashes, pair_counts = _counts(tokens, group["trains"].to_numpy())
        overall = in_order_of(np.concatenate([tokens.words, pair_hashes]), totals)
        words, pair_counts = overall[: len(words)], overall[len(words) :]
        automaton = build_automaton(words, pairs, pair_counts, total)
        starts = np.cumsum(tokens.sizes) - tokens.sizes
        base = np.log10((words + 0.5) / (total.tokens + 0.5 * (total.distinct + 1)))
        return pa.table({
            "row": group["row"], "n_tokens": tokens.sizes, "n_known": np.add.reduceat((words > 0)[tokens.ids].astype(np.int64), starts),
            "train_tokens": np.full(len(starts), total.tokens), "base_score": np.add.reduceat(base[tokens.ids], starts),
            "score": automaton.score(tokens.ids, tokens.sizes)})

    outputs = {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double"}
    schema = rows.select("row", *[F.lit(None).cast(t).alias(n) for n, t in outputs.items()]).schema
    scored = rows.groupBy("part").cogroup(totals.groupBy("part")).applyInArrow(score, schema)
    return with_outputs("row", scored, list(outputs), docs)
