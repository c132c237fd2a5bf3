"""Documents whose word shingles overlap, joined by PartEnum signatures.

Shingle sets are grouped by size into bands, and each band divides the space of
shingle hashes into groups of three parts. Two sets that are similar enough differ
in so few shingles that some group holds at most one difference, and then two of its
parts agree. So every set signs each pair of parts of its groups, in order, until it
has more groups than differences are allowed: similar sets share a signature.

Signatures only propose pairs; shingle sets decide them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocoline.llm.components import components
from tocoline.llm.joins import join_with_nulls
from tocoline.llm.shared_keys import bucket_count, characters, shared_keys
from tocoline.llm.words import groups, mixed, run_hashes, sliced, word_hashes
from tocoline.session import work_dir

# Bytes of documents whose shingles are in memory together, about.
BATCH_BYTES = 4 << 20
SHINGLE_WORDS = 5
# Sets are linked if intersection / union is at least this many hundredths.
SIMILARITY = 80

_PAIRS = np.array([[0, 1], [0, 2], [1, 2]])


def shingle_sets(texts: list[bytes], length: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    ASCII letters are lower-cased. A text of fewer words is one shingle; one without
    words has none.
    """
    for some in groups(texts):
        hashes, counts = word_hashes([t.lower() for t in texts[some]])
        runs = run_hashes(hashes, length)
        start = 0
        for n in counts.tolist():
            own = runs[start : start + n - length + 1] if n >= length else run_hashes(hashes[start : start + n], n)[: n > 0]
            yield np.unique(own)
            start += n


def _bands(size: int) -> set[int]:
    """Bands of a set: its own, and that of the largest sets it can be similar to."""
    return {size.bit_length(), (size * 100 // SIMILARITY).bit_length()}


def _part_signatures(
    shingles: np.ndarray, size: int, parts_for: int
) -> tuple[list[np.ndarray], bool]:
    """Signatures over the parts of the set's bands, and whether they are enough.

    ``size`` is the whole set's; a band has a group of parts for every ``parts_for``
    shingles of its largest sets.
    """
    found, enough = [], True
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles))])
    for band in _bands(size):
        n_groups = max((1 << band) // parts_for, 1)
        part = (shingles >> np.uint64(32)) * np.uint64(3 * n_groups) >> np.uint64(32)
        ends = np.searchsorted(part, np.arange(3 * n_groups + 1, dtype=np.uint64))
        held = np.diff(ends).reshape(-1, 3)
        good = np.cumsum((held > 0).sum(1) > 1)
        used = int(np.searchsorted(good, size // 8 + 1)) + 1
        enough &= used <= n_groups
        contents = np.diff(sums[ends]).reshape(-1, 3)[:used]
        start = (parts_for << 48) + (band << 40)
        label = np.arange(start, start + 3 * len(contents), dtype=np.uint64)
        pairs = mixed(contents[:, _PAIRS[:, 0]]) + contents[:, _PAIRS[:, 1]]
        pairs = mixed(pairs + mixed(label).reshape(-1, 3))
        found.append(pairs[held[:used][:, _PAIRS].sum(2) > 0])
    return found, enough


def signatures(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """PartEnum signatures of a set of sorted hashes.

    Sets with a similarity of at least 0.8 share a signature. Let them differ in d
    shingles; d is at most a quarter of either's size. A group of parts is good if at
    most one part is empty. Of more than d / 2 good groups one has at most one
    difference, so a pair of its parts agrees and isn't empty. The set that needs fewer
    groups to have as many good ones is the one this holds for, and the other signs at
    least those groups.

    Shingles in ``common`` (sorted) are left out at first, so that documents which only
    have a well-known passage in common don't share signatures. A set without enough
    good groups then also signs parts of all its shingles, and if those are too few, its
    first shingles singly, of which two such similar sets share one.
    """
    if not len(shingles):
        return shingles
    known = np.zeros(len(shingles), bool)
    if len(common):
        at = np.searchsorted(common, shingles)
        known = common[np.minimum(at, len(common) - 1)] == shingles
    rare = shingles[~known]
    found, enough = _part_signatures(rare, len(shingles), 5)
    if not enough:
        more, enough = _part_signatures(shingles, len(shingles), 7)
        found += more
    if not enough:
        ordered = np.concatenate([rare, shingles[known]])
        found.append(mixed(ordered[: len(shingles) // 4 + 1]))
    return np.unique(np.concatenate(found))


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _parities(shingles: np.ndarray) -> np.ndarray:
    """For 256 parts of the hash space, whether they hold an odd number of shingles.

    Every bit in which two sets' parities differ is a difference of the sets.
    """
    held = np.bincount((mixed(shingles) & np.uint64(255)).astype(np.int64), minlength=256)
    return np.packbits((held & 1).astype(np.uint8)).view(np.int64)


def _set_ids(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit id and the parities of each document's shingles.

    The first row of a batch also has the shingles ``common`` in it, with their numbers
    of documents.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, BATCH_BYTES):
            sets = list(shingle_sets(_texts(batch)))
            rows = [
                (len(s), int(mixed(s).sum()), int(mixed(s ^ np.uint64(0x5555555555555555)).sum()))
                for s in sets
            ]
            columns = [np.array(c, np.uint64).view(np.int64) for c in zip(*rows)] or [[]] * 3
            shingles, held = np.unique(
                np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True
            )
            often = held >= max(4, len(sets) // 500)
            common = dict(zip(shingles[often].view(np.int64).tolist(), held[often].tolist()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    *(pa.array(c, pa.int64()) for c in columns),
                    pa.array([_parities(s) for s in sets], pa.list_(pa.int64())),
                    pa.array(
                        [list(common.items()), *[None] * (len(sets) - 1)][: len(sets)],
                        pa.map_(pa.int64(), pa.int64()),
                    ),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "parities", "common"],
            )

    return docs.mapInArrow(
        described,
        "doc_id long, n_shingles long, set_a long, set_b long, parities array<long>, "
        "common map<long,long>",
    )


def _common_shingles(described: DataFrame) -> np.ndarray:
    """Shingles in at least a thousandth of all documents, by what batches report.

    At most a thousand times the mean size of a set, so a few MB for any corpus.
    Which shingles count as common changes the work, not the result.
    """
    least = max(20, described.count() // 1000)
    found = (
        described.select(F.explode("common").alias("shingle", "held"))
        .groupBy("shingle")
        .agg(F.sum("held").alias("held"))
        .where(F.col("held") >= least)
        .select("shingle")
        .toArrow()
    )
    return np.sort(found.column("shingle").to_numpy().view(np.uint64))


def outline(shingles: np.ndarray) -> np.ndarray:
    """A bit for each of some parts of the hash space: whether it holds an odd number of shingles.

    There are one to two bits for each shingle, in a power of two of 64-bit words. Half as
    many words follow from joining both halves by exclusive or.
    """
    words = 1 << (len(shingles) // 64).bit_length()
    held = mixed(shingles) & np.uint64(64 * words - 1)
    odd = np.bincount(held.astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, its ``shingles`` as an array and their ``outline``."""
    longs = pa.list_(pa.int64())

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, BATCH_BYTES):
            sets = list(shingle_sets(_texts(batch)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([s.view(np.int64) for s in sets], longs),
                    pa.array([outline(s) for s in sets], longs),
                ],
                ["doc_id", "shingles", "outline"],
            )

    return docs.mapInArrow(listed, "doc_id long, shingles array<long>, outline array<long>")


def _close(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that may be similar enough by their sets' outlines.

    Every bit in which outlines differ is a difference of the sets, and sets of similarity
    s differ in at most (1 - s) / (1 + s) of their sizes' sum. Outlines take a small part of
    the room of the sets, which then need to meet for few other than similar ones.
    """
    sized = sets.select("doc_id", "outline", F.size("shingles").alias("size"))
    a, b = (
        sized.select(F.col("doc_id").alias(n), F.struct("outline", "size").alias(f"of_{n}"))
        for n in "ab"
    )

    def folded(bits: str, words: str) -> str:
        halves = f"slice({bits}, 1, {words}), slice({bits}, {words} + 1, {words})"
        return f"if(size({bits}) > {words}, zip_with({halves}, (x, y) -> x ^ y), {bits})"

    words = "least(size(of_a.outline), size(of_b.outline))"
    both = f"{folded('of_a.outline', words)}, {folded('of_b.outline', words)}"
    differing = f"aggregate(zip_with({both}, (x, y) -> bit_count(x ^ y)), 0, (n, m) -> n + m)"
    limit = f"{100 - SIMILARITY} * (of_a.size + of_b.size)"
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .where(F.expr(f"{100 + SIMILARITY} * {differing} <= {limit}"))
        .select("a", "b")
    )


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets are similar enough."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    # few pairs are left in later steps; only their sets need to be shuffled then
    b = b.join(pairs.select("b"), "b", "left_semi")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .where(100 * both >= SIMILARITY * (F.size("of_a") + F.size("of_b") - both))
        .select("a", "b")
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """The group of each document under links of similar shingle sets.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct runs of
    five words) and ``component_id``, the smallest id that links lead to, its own
    included. Documents link when their sets' Jaccard similarity is at least 0.8;
    documents without words link with none. Rows without an id form no groups and have
    a null ``component_id``; rows with the same id count as one document.

    Equal sets are joined first, by their ids. Then, of the documents that share a
    signature, each is compared with the most linked one, which ties a group of near
    copies together without comparing all pairs. Last, documents that share a signature
    but are still apart are compared with each other, so that no link is lost.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "similar-documents")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    described = saved(_set_ids(texts), "described")
    known = described.where("doc_id is not null and n_shingles > 0").dropDuplicates(["doc_id"])
    first = known.groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("first"))
    copies = saved(
        known.join(first, ["n_shingles", "set_a", "set_b"]).select(
            "doc_id", "first", F.col("n_shingles").alias("size"), "parities"
        ),
        "copies",
    )

    common = _common_shingles(described)

    def signed(batch: pa.RecordBatch):
        each = [signatures(s, common) for s in shingle_sets(_texts(batch))]
        row = np.repeat(np.arange(len(each)), [len(s) for s in each])
        keys = np.concatenate([np.zeros(0, np.uint64), *each])
        return keys, row, np.ones(len(keys), bool)

    n_buckets = bucket_count(characters(docs) // 10)
    shared = shared_keys(texts.where("doc_id is not null"), signed, n_buckets, firsts=True, batch_bytes=BATCH_BYTES)
    signed_by = saved(
        shared.select("doc_id", F.col("key").alias("signature"))
        .join(copies.select("doc_id", "first"), "doc_id")
        .select(F.col("first").alias("doc_id"), "signature")
        .distinct(),
        "signed-by",
    )
    members = saved(_with_possible_partner(_telling(signed_by), copies), "members")
    ends = saved(members.select("doc_id").distinct(), "ends")
    sets = saved(_sets(texts.join(ends, "doc_id").dropDuplicates(["doc_id"])), "sets")
    links = tried = spark.createDataFrame([], "a long, b long")
    step = 0
    while True:
        step += 1
        grouped = saved(_grouped(ends, links), f"grouped-{step}")
        split = saved(_split_signatures(members, grouped), f"split-{step}")
        hubs = saved(_with_hub(split, links).join(tried, ["a", "b"], "left_anti"), f"hubs-{step}")
        near = saved(_close(hubs, sets), f"near-{step}")
        more = saved(_similar(near, sets), f"links-{step}")
        tried = tried.union(hubs)
        if more.isEmpty():
            break
        links = links.union(more)
    apart = saved(_apart(split, split, "a.doc_id < b.doc_id").join(tried, ["a", "b"], "left_anti"), "apart")
    last = saved(_similar(saved(_close(apart, sets), "near"), sets), "last-links")
    tied = links.union(last).union(copies.where("doc_id != first").select("first", "doc_id"))
    return join_with_nulls(
        described.select("doc_id", "n_shingles"),
        components(tied).withColumnRenamed("node", "doc_id"),
        ["doc_id"],
        "left",
    ).select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest id of each group, all columns unchanged.

    Groups are those of :func:`similar_documents`; rows without an id stay.
    """
    others = similar_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti")


def _grouped(docs: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component`` under ``links`` of each of ``docs``."""
    tied = components(links).withColumnRenamed("node", "doc_id")
    return docs.join(tied, "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component")
    )


def _can_be_similar() -> str:
    """Condition on rows ``a`` and ``b``: by size and parities they may be similar enough.

    Sets of similarity s differ in at most (1 - s) / (1 + s) of their sizes' sum.
    """
    differing = " + ".join(f"bit_count(a.parities[{i}] ^ b.parities[{i}])" for i in range(4))
    return (
        f"100 * least(a.size, b.size) >= {SIMILARITY} * greatest(a.size, b.size) and "
        f"{100 + SIMILARITY} * ({differing}) <= {100 - SIMILARITY} * (a.size + b.size)"
    )


def _telling(signed_by: DataFrame) -> DataFrame:
    """``signed_by`` with one signature of those that exactly the same documents have.

    Near copies share most of their signatures, and each further one would only propose
    the same pairs again. Groups of documents are told apart by their size and two
    64-bit hashes, which merge before the shuffle.
    """
    groups = signed_by.groupBy("signature").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("doc_id")).alias("x"),
        F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y"),
    )
    kept = groups.where("n > 1").groupBy("n", "x", "y").agg(F.min("signature").alias("signature"))
    return signed_by.join(kept.select("signature"), "signature")


def _with_possible_partner(signed_by: DataFrame, traits: DataFrame) -> DataFrame:
    """The signatures of documents that another document with one of them may be similar to,
    with the documents' ``size`` and ``parities``."""
    rows = signed_by.join(traits.select("doc_id", "size", "parities"), "doc_id")
    a, b = rows.alias("a"), rows.alias("b")
    together = F.col("a.signature") == F.col("b.signature")
    partner = together & F.expr(f"a.doc_id != b.doc_id and {_can_be_similar()}")
    return a.join(b, partner, "left_semi")


def _split_signatures(members: DataFrame, grouped: DataFrame) -> DataFrame:
    """The ``members`` of signatures that documents of several components have."""
    rows = members.join(grouped, "doc_id")
    split = rows.groupBy("signature").agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    )
    return rows.join(split.where("low < high").select("signature"), "signature")


def _apart(a: DataFrame, b: DataFrame, condition: str = "true") -> DataFrame:
    """Pairs of ``a`` and ``b`` that share a signature, are in different components, may be
    similar and meet the ``condition``."""
    a, b = a.alias("a"), b.alias("b")
    together = F.col("a.signature") == F.col("b.signature")
    apart = F.expr(f"a.component != b.component and {condition} and {_can_be_similar()}")
    return (
        a.join(b, together & apart)
        .select(F.expr("least(a.doc_id, b.doc_id) a"), F.expr("greatest(a.doc_id, b.doc_id) b"))
        .distinct()
    )


def _with_hub(split: DataFrame, links: DataFrame) -> DataFrame:
    """Each document with the most linked one (the smallest id of such) that shares a signature."""
    ends = links.select(F.col("a").alias("doc_id")).union(links.select("b"))
    degree = ends.groupBy("doc_id").agg(F.count(F.lit(1)).alias("degree"))
    best = F.max(
        F.struct(
            F.coalesce("degree", F.lit(0)).alias("degree"),
            (-F.col("doc_id")).alias("order"),
            "doc_id",
            "component",
            "size",
            "parities",
        )
    )
    hubs = (
        split.join(degree, "doc_id", "left")
        .groupBy("signature")
        .agg(best.alias("hub"))
        .select("signature", "hub.*")
    )
    return _apart(split, hubs)
