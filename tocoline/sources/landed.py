"""Uploaded JSON-lines files of messages that gateways buffered while offline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tocoline.functions.text import decode_utf8

# Declared schema of one uploaded line.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_number", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)


def _prefix(root: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/"
    return "file:" + os.path.abspath(root.replace("file:", "", 1)).rstrip("/") + "/"


def read_landed_folder(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Read every ``*.jsonl`` file under ``path`` into rows of :data:`LINE_SCHEMA`.

    Lines end at ``\\n``; carriage returns are kept, and the byte-order mark of a file is not
    part of its first line. ``file_name`` is the path relative to ``root`` (default ``path``),
    e.g. ``uploads/2026/03/03/<device>/<batch>.jsonl``.

    Large files are read in splits. A split's lines are numbered by their place in it plus
    the lines of the file's earlier splits; only these counts, one for each split, are
    gathered per file.
    """
    prefix = _prefix(root or path)
    lines = (
        spark.read.schema("value string")
        .option("lineSep", "\n")
        .option("pathGlobFilter", "*.jsonl")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),  # in order within a split
            decode_utf8(F.col("value")).alias("line"),
        )
    )
    splits = lines.groupBy("path", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("path", "split", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    # file names are percent-encoded in the metadata of files
    full = F.regexp_replace(F.url_decode(F.replace(F.col("path"), F.lit("+"), F.lit("%2B"))), "^file:/+", "file:/")
    name = F.when(full.startswith(prefix), F.substring(full, len(prefix) + 1, 1 << 30)).otherwise(full)
    numbered = lines.join(before, ["path", "split"])
    return numbered.select(
        name.alias("file_name"), (F.col("place") - F.col("first") + F.col("before") + 1).alias("line_number"), "line"
    )
