"""Equi-joins in which null keys are equal."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def join_with_nulls(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys``, null being equal to null; the keys come out once, from ``left``."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = reduce(
        lambda a, b: a & b, (left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys)
    )
    return left.join(renamed, same, how).drop(*(f"_right_{k}" for k in keys))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
