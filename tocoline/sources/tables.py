"""Named Parquet tables in one folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocoline.sources.landed import LINE_SCHEMA
from tocoline.sources.records import RECORD_SCHEMA

_SCHEMAS = {
    "monitor_records": RECORD_SCHEMA,
    "landed_lines": LINE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; known tables use their declared schema."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
