"""Uploaded JSON-lines files: folder reading, validation and upload statistics."""

from __future__ import annotations

import rules_oracle as rules
from tocoline.sources.landed import read_landed_folder


def _clean(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    return line.strip(" \t\r\n")


def write_files(rows, folder):
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append((r["line_number"], r["line"]))
    for name, lines in by_file.items():
        target = folder / name
        target.parent.mkdir(parents=True, exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            for _, line in sorted(lines):
                fh.write(line + "\n")


def test_files_larger_than_a_split_are_numbered_throughout(spark, tmp_path):
    # lines made up for the test, some blank, longer than others or with a carriage return
    lines = [f"{i} é" * (i % 9) + "\r" * (i % 2) for i in range(3000)]
    for name in ("a b+c%41.jsonl", "d/e.jsonl"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, "5000")
    try:
        found = read_landed_folder(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() > 10
        rows = found.collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    expected = {(name, i, line) for name in ("a b+c%41.jsonl", "d/e.jsonl") for i, line in enumerate(lines, 1)}
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
