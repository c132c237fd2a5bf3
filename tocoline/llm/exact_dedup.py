"""Exact duplicates: group texts by a 128-bit hash, then tell real copies from hash collisions.

Everything here is a DataFrame expression. Texts are shuffled once, after each
task has merged its own copies, so a text that fills a third of the corpus costs
one row a task; the per-document result joins on hashes alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocoline.llm.joins import free_name

from tocoline.session import work_dir


def hash128(text: Column) -> Column:
    """The MD5 of a text as 16 bytes."""
    return F.unhex(F.md5(text))


def copy_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    digest: Callable[[Column], Column] = hash128,
) -> DataFrame:
    """For each document, the copy of its text that stays.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest or,
    with ``keep="largest"``, the largest id among equal texts), ``group_size``
    (rows with that text), ``kept`` (``doc_id`` is ``keep_id``) and ``text_sha256``.

    Texts are equal when their bytes are; a null text counts as empty. Rows that
    repeat an id and its text are counted singly and all marked ``kept``. A null id
    stays only where no copy has an id. Other columns of ``docs`` are not read.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("digest", digest(F.col("text")))

    def grouped(rows: DataFrame) -> DataFrame:
        # grouping by the text as well as its hash compares the bytes
        return rows.groupBy("digest", "text").agg(
            best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        )

    path = work_dir(docs.sparkSession, "copy-groups")
    grouped(texts).withColumn("text_sha256", F.sha2("text", 256)).drop("text").write.parquet(path)
    groups = docs.sparkSession.read.parquet(path)
    collided = groups.groupBy("digest").count().where("count > 1").select("digest")
    if collided.isEmpty():
        found = texts.select("doc_id", "digest").join(groups, "digest")
    else:
        single = groups.join(collided, "digest", "left_anti")
        mixed = texts.join(collided, "digest")
        found = (
            texts.select("doc_id", "digest")
            .join(single, "digest")
            .unionByName(
                mixed.join(grouped(mixed), ["digest", "text"])
                .withColumn("text_sha256", F.sha2("text", 256))
                .drop("text")
            )
        )
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, *, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each text, all columns unchanged (see :func:`copy_groups`).

    Of rows that repeat the kept id and its text one stays, whichever comes first.
    """
    digest = free_name(docs, "digest")
    staying = (
        copy_groups(docs, keep=keep)
        .where("kept")
        .select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
        .distinct()
    )
    marked = docs.withColumn(digest, F.sha2(F.coalesce("text", F.lit("")), 256))
    same = marked["doc_id"].eqNullSafe(staying["_id"]) & (marked[digest] == staying["_digest"])
    return marked.join(staying, same, "left_semi").dropDuplicates(["doc_id", digest]).drop(digest)
