"""Find the passages that training documents share with benchmark items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.llm.common import ascii_lower, let, store, with_outputs

#: Words are runs of letters and digits; every non-ASCII character counts as a letter.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _gram_hashes(tokens: Column, k: int) -> Column:
    """The hash of the k words from each position on."""
    return let(F.transform(tokens, lambda t: F.xxhash64(t)), lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - k), lambda i: F.xxhash64(*[h[i + n] for n in range(k)])))


def _anchor_offset(hashes: Column, start: Column, width: int) -> Column:
    """Where, from 0, the first smallest hash of the window that begins at ``start`` lies."""
    return let(F.slice(hashes, start, width), lambda w: F.array_position(w, F.array_min(w)).cast("int") - 1)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                       key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """Add ``n_words``, ``spans`` and ``items`` to every document.

    ``spans`` are the merged word ranges (``start`` from 0, ``stop`` exclusive) that lie inside an
    occurrence of ``window`` consecutive words of a benchmark item; ``items`` are the ids, as
    sorted text, of the items with such windows. An item with fewer words is one window.

    Winnowing picks, in each window, the smallest hash of its half-length word groups. Equal
    windows pick the same group, so every shared window has a group that both sides picked.
    Only those groups are joined; their surroundings are then compared word by word.

    NULL and empty texts have no words. Items whose id is NULL are ignored. Rows that repeat
    an id are matched by id and text, so each gets its own result. Input columns named like an
    output are replaced.
    """
    items = store(benchmark.dropna(subset=[item]).select(F.col(item).cast("string").alias("item"), words(F.col(text)).alias("words")).where("size(words) > 0"))
    lengths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(window))).distinct().collect()]  # at most `window`
    base = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("same"), F.col(text).alias("text"))

    hits = None
    for length in sorted(lengths):
        found = _shared_windows(base, items, length, window)
        hits = found if hits is None else hits.unionByName(found)
    counted = base.select("row", "key", "same", F.coalesce(F.regexp_count(ascii_lower(F.col("text")), F.lit(WORD)), F.lit(0)).cast("bigint").alias("n_words"))
    if hits is None:
        hits = base.limit(0).select("key", "same", F.lit(0).alias("start"), F.lit(0).alias("stop"), F.lit("").alias("item"))
    spans = hits.groupBy("key", "same").agg(
        _merged(F.array_sort(F.collect_set(F.struct("start", "stop")))).alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
    spans = spans.withColumnsRenamed({"key": "hit_key", "same": "hit_same"})
    out = counted.join(spans, F.col("key").eqNullSafe(F.col("hit_key")) & (F.col("same") == F.col("hit_same")), "left").select(
        "row", "n_words", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return with_outputs("row", out, ["n_words", "spans", "items"], docs)


def _shared_windows(docs: DataFrame, items: DataFrame, length: int, window: int) -> DataFrame:
    """Every occurrence in ``docs`` of a ``length``-word window of ``items``."""
    k = max(1, length // 2)
    width = length - k + 1  # word groups in a window

    # Item windows, each with the group it picks and where in the window that lies.
    whole = F.size("words") == length if length < window else F.size("words") >= length
    hashed = items.where(whole).select("item", "words", _gram_hashes(F.col("words"), k).alias("hashes"))
    asked = store(hashed.select("item", F.explode(let(F.struct("words", "hashes"), lambda d: F.transform(
        F.sequence(F.lit(1), F.size(d["words"]) - (length - 1)), lambda i: F.struct(
            F.slice(d["words"], i, length).alias("window"), _anchor_offset(d["hashes"], i, width).alias("offset"),
            d["hashes"][i - 1 + _anchor_offset(d["hashes"], i, width)].alias("hash"))))).alias("w")).select("item", "w.*").distinct())
    anchors = store(asked.select("hash").distinct())

    # First only which documents pick one of the items' groups at all.
    long_enough = lambda body: lambda w: F.when(F.size(w) >= length, body(w))
    smallest = lambda h: F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size(h) - width), lambda i: F.least(*[h[i + n] for n in range(width)]) if width > 1 else h[i]))
    picks = docs.select("key", "same", F.explode(let(words(F.col("text")), long_enough(lambda w: let(_gram_hashes(w, k), smallest)))).alias("hash"))
    suspects = store(picks.join(anchors, "hash", "left_semi").select("key", "same").distinct()).withColumnsRenamed({"key": "k", "same": "s"})

    # Then, in those, where the groups lie, with the words of every window that can hold them.
    def picked(d: Column) -> Column:
        positions = F.array_distinct(F.transform(
            F.sequence(F.lit(1), F.size(d["words"]) - (length - 1)), lambda i: i + _anchor_offset(d["hashes"], i, width)))
        return F.transform(positions, lambda p: let(F.greatest(p - (width - 1), F.lit(1)), lambda first: F.struct(
            p.alias("at"), first.alias("first"), d["hashes"][p - 1].alias("hash"), F.slice(d["words"], first, p - first + length).alias("near"))))

    groups = docs.join(suspects, F.col("key").eqNullSafe(F.col("k")) & (F.col("same") == F.col("s")), "left_semi").select(
        "key", "same", F.explode(let(words(F.col("text")), long_enough(lambda w: let(
            F.struct(w.alias("words"), _gram_hashes(w, k).alias("hashes")), picked)))).alias("g")).select("key", "same", "g.*")
    candidates = groups.join(anchors, "hash", "left_semi").join(asked, "hash")
    start = F.col("at") - F.col("offset")
    inside = F.when(start >= F.col("first"), F.slice("near", F.greatest(start - F.col("first") + 1, F.lit(1)), length))
    return candidates.where(inside == F.col("window")).select(
        "key", "same", (start - 1).alias("start"), (start - 1 + length).alias("stop"), "item").distinct()


def _merged(spans: Column) -> Column:
    """Sorted spans with those that overlap or touch joined into one."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["stop"] >= span["start"]), joined).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.array().cast("array<struct<start:int,stop:int>>"), add)
