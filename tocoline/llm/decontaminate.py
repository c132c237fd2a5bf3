"""Benchmark passages inside documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. An occurrence of a
window holds every shingle of it, so one shingle is prefix enough: the rarest in
the corpus. Documents are joined on that shingle alone, the window is laid over
the document at the place the shingle gives, and its words are compared. All of
it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocoline.llm.joins import free_name, join_with_nulls
from tocoline.session import work_dir

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Benchmark shingles are broadcast up to this many rows (about 64 MB); beyond it
# Spark shuffles both sides.
BROADCAST_ROWS = 1_000_000
# Texts are searched in parts of this many words, so that a shingle carries its
# surroundings and not its whole text.
PART_WORDS = 128

# Characters that part words: ASCII without digits and letters.
_PARTING = "".join(map(chr, range(128)))
_PARTING = "".join(c for c in _PARTING if not c.isalnum() and c != " ")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, lower-cased ASCII letters and non-ASCII characters."""
    spaced = F.translate(text, _UPPER + _PARTING, _LOWER + " " * len(_PARTING))
    return F.array_remove(F.split(F.coalesce(spaced, F.lit("")), " "), "")


def _shingles(words: Column, size: int) -> Column:
    """Hashes of the runs of ``size`` words, by start."""
    starts = F.sequence(F.lit(1), F.size(words) - size + 1)
    return F.when(
        F.size(words) >= size, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))
    ).otherwise(F.array().cast("array<bigint>"))


def item_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(item_id, words)``: each run of ``window`` words; a shorter item is one window."""
    words = items.select("item_id", words_of(F.col("text")).alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return words.select("item_id", "all", F.explode(starts).alias("start")).select(
        "item_id", F.slice("all", F.col("start"), window).alias("words")
    ).distinct()


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    shingle: int = SHINGLE_WORDS,
) -> DataFrame:
    """Every place where a window of a benchmark item occurs in a document.

    Returns ``doc_id``, ``text_hash`` (of the text, to tell apart documents that
    share an id), ``start`` (from 1), ``length`` (both in words) and ``words``; one
    row per document, place and window.
    """
    spark = docs.sparkSession
    windows = item_windows(items, window).select("words").distinct()
    path = work_dir(spark, "benchmark-shingles")
    # shorter windows than a shingle are their own shingle
    size = F.least(F.size("words"), F.lit(shingle))
    windows.select(
        "words",
        size.alias("size"),
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.size("words") - size),
                lambda i: F.xxhash64(F.slice("words", i + 1, size)),
            )
        ).alias("offset", "shingle"),
    ).write.parquet(path)
    parts = spark.read.parquet(path)
    sizes = [r.size for r in parts.select("size").distinct().collect()]  # at most `shingle` rows
    small = parts.count() <= BROADCAST_ROWS

    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("text_words")
    )

    def joined(rows: DataFrame, known: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(known) if small else known, ["size", "shingle"])

    # each part with a window's length of words on both sides, from the word numbered ``first``
    starts = F.sequence(F.lit(1), F.size("text_words"), F.lit(PART_WORDS))
    surrounded = F.transform(
        F.when(F.size("text_words") > 0, starts),
        lambda at: F.struct(
            at.alias("at"),
            F.greatest(at - window, F.lit(1)).alias("first"),
            F.slice(
                "text_words",
                F.greatest(at - window, F.lit(1)),
                at - F.greatest(at - window, F.lit(1)) + PART_WORDS + window,
            ).alias("near"),
        ),
    )
    pieces = texts.select("doc_id", "text_hash", F.inline(surrounded))

    def placed(rows: DataFrame, columns: list[str], shingles: Callable[[int], Column]) -> DataFrame:
        each = [
            rows.select(*columns, F.lit(n).alias("size"), F.posexplode(shingles(n)).alias("place", "shingle"))
            for n in sizes or [shingle]
        ]
        return reduce(DataFrame.unionByName, each)

    def of_part(n: int) -> Column:
        # shingles that start in the part itself
        low = F.col("at") - F.col("first") + 1
        high = F.least(low + PART_WORDS - 1, F.size("near") - n + 1)
        hashes = F.transform(F.sequence(low, high), lambda i: F.xxhash64(F.slice("near", i, n)))
        return F.when(high >= low, hashes).otherwise(F.array().cast("array<bigint>"))

    frequency = (
        joined(placed(texts, [], lambda n: _shingles(F.col("text_words"), n)), parts.select("size", "shingle").distinct())
        .groupBy("size", "shingle")
        .agg(F.count(F.lit(1)).alias("places"))
    )
    # a window with a shingle that no document has occurs nowhere
    rarest = (
        parts.join(frequency, ["size", "shingle"], "left")
        .groupBy("words", "size")
        .agg(
            F.min(
                F.struct(F.coalesce("places", F.lit(0)).alias("places"), "shingle", "offset")
            ).alias("prefix")
        )
        .where("prefix.places > 0")
        .select("words", "size", "prefix.shingle", "prefix.offset")
    )
    start = F.col("at") + F.col("place") - F.col("offset")
    return (
        joined(placed(pieces, ["doc_id", "text_hash", "at", "first", "near"], of_part), rarest)
        .withColumns({"start": start, "length": F.size("words")})
        .where("start >= 1")
        .where(F.slice("near", F.col("start") - F.col("first") + 1, F.col("length")) == F.col("words"))
        .select("doc_id", "text_hash", "start", "length", "words")
        .distinct()
    )


def contamination(docs: DataFrame, items: DataFrame, *, window: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document is benchmark text.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any passage), ``n_items`` and ``items_sha256`` (of the sorted ids, joined
    by commas) and ``contaminated``. Null and wordless texts have no words and no
    hits; items without words never occur. Rows that repeat an id are judged each by
    its own text. Other columns are not read.
    """
    path = work_dir(docs.sparkSession, "benchmark-passages")
    find_passages(docs, items, window=window).write.parquet(path)
    passages = docs.sparkSession.read.parquet(path)
    key = ["doc_id", "text_hash"]
    # a passage adds the words beyond the end of those that start before it
    before = (
        Window.partitionBy(*key)
        .orderBy("start", "length")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reached = F.greatest("start", F.max(F.expr("start + length")).over(before))
    places = passages.select(*key, "start", "length").distinct()
    covered = (
        places.withColumn("reached", reached)
        .groupBy(*key)
        .agg(F.sum(F.greatest(F.expr("start + length - reached"), F.lit(0))).alias("n_hit"))
    )
    found = (
        passages.select(*key, "words")
        .distinct()
        .join(item_windows(items, window), "words")
        .select(*key, F.col("item_id").cast("string").alias("item"))
        .groupBy(*key)
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    texts = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.size(words_of(F.col("text"))).cast("long").alias("n_words"),
    )
    hits = join_with_nulls(covered, found, key, "inner")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return join_with_nulls(texts, hits, key, "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.concat_ws(",", "items"), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, all columns unchanged."""
    key = free_name(docs, "text_hash")
    passages = find_passages(docs, items).select("doc_id", F.col("text_hash").alias(key)).distinct()
    marked = docs.withColumn(key, F.xxhash64("text"))
    return join_with_nulls(marked, passages, ["doc_id", key], "left_anti").drop(key)
