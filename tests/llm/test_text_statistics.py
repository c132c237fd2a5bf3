"""Repetition rules, ranked search and collocations against plain statements of their rules."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tocoline.llm import collocations, lexical_search, queries, repetition, words


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the tests: shared phrases, repeated lines and rows, odd characters."""
    pick = random.Random(8)
    vocabulary = ["The", "the", "of", "été", "x1", "don't", "a\x00b", "\x1f", *(f"w{i}" for i in range(30))]
    out = [(0, None, "en"), (1, "", None), (2, " \n\t ", "en"), (3, "one", "en"), (4, "é" * 40, None)]
    for i in range(5, 260):
        line = " ".join(pick.choices(vocabulary, k=pick.randrange(1, 20)))
        lines = [pick.choice([line, f"New York City, {line}", " ".join(pick.choices(vocabulary, k=30))])
                 for _ in range(pick.randrange(1, 12))]
        out.append((i, pick.choice(["\n", ". ", "\r\n"]).join(lines), pick.choice(["en", "de", None])))
    long = " ".join(pick.choices(vocabulary, k=60_000))
    return [*out, (260, long, "de"), *((i, out[50][1], out[50][2]) for i in range(261, 300))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    clash = "doc_id long, text string, lang string, score string, rank string"
    return spark.createDataFrame([(*r, "s", "r") for r in rows], clash).repartition(4)


def repetition_counts(text: str | None) -> tuple:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = Counter(zip(found, found[1:], found[2:]))
    inside = {i + k for i in range(len(found) - 2) if runs[tuple(found[i : i + 3])] > 1 for k in range(3)}
    return (
        len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(inside),
        len(found) < 50 or 100 * len(inside) > 50 * len(found),
    )


def test_repetition_counts(docs, rows):
    measured = docs.select("doc_id", repetition.repetition(F.col("text")).alias("m")).select("doc_id", "m.*")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = {r.doc_id: tuple(r[c] for c in columns) for r in measured.collect()}
    assert got == {i: repetition_counts(text) for i, text, _ in rows}


def test_shares_of_repeated_runs_and_the_verdict():
    plain = " ".join(f"p{i}" for i in range(100))
    again = " ".join(f"q{i}" for i in range(12))
    texts = [plain, f"{plain} {again} and {again}", "\n".join([plain, *["same line here"] * 3])]
    measured = repetition.measure([t.encode() for t in texts])
    chars = [len(t.replace(" ", "").replace("\n", "")) for t in texts]
    for length in repetition.RUN_LIMITS:
        share = 2 * len(again.replace(" ", "")) / chars[1]
        assert measured[f"dup_{length}_words"][:2] == pytest.approx([0, share])
    assert measured["kept"].tolist() == [True, False, False]  # two of the last one's lines were there before


def plain_search(rows, items, k=10):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))

    counted = {i: Counter(terms(text)) for i, text, _ in rows}
    lengths = {i: c.total() for i, c in counted.items() if c}
    n, total = len(lengths), sum(lengths.values())
    df = Counter(t for c in counted.values() for t in c)
    out = set()
    for item, text in items:
        scores = Counter()
        for term in terms(text):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
            for doc in lengths:
                if tf := counted[doc][term]:
                    m = 25 + 75 * lengths[doc] * n // total
                    scores[doc] += weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        best = sorted((-s, doc) for doc, s in scores.items() if s > 0)[:k]
        out |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(best, 1)}
    return out


def test_search_finds_the_best_documents(spark, docs, rows, monkeypatch):
    items = [(i, rows[i * 7 + 6][1][:300]) for i in range(30)] + [(30, None), (31, "nowhere"), (32, "THE w1 w1")]
    asked = spark.createDataFrame([*items, items[3]], "item_id int, text string")
    assert {tuple(r) for r in lexical_search.search(docs, asked).collect()} == plain_search(rows, items)
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", 5000)
    monkeypatch.setattr(lexical_search, "FIRST_READ", 1)
    monkeypatch.setattr(lexical_search, "ITEMS", 12)
    assert {tuple(r) for r in lexical_search.search(docs, asked).collect()} == plain_search(rows, items)


def plain_collocations(rows, least, top):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(found)
            counts.update((lang, *found[i : i + m]) for m in range(1, 5) for i in range(len(found) - m + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    held = Counter()
    for (lang, *longer), a in frequent.items():
        for m in range(2, len(longer)):
            for i in range(len(longer) - m + 1):
                part = (lang, *longer[i : i + m])
                held[part] = max(held[part], a)
    ranked = {}
    for (lang, *phrase), a in frequent.items():
        if 100 * held[lang, *phrase] >= 80 * a:
            continue
        cuts = [(counts[lang, *phrase[:k]], counts[lang, *phrase[k:]]) for k in range(1, len(phrase))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        ranked.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, found in ranked.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    }


def test_collocations_are_counted_and_ranked(docs, rows, monkeypatch):
    expected = plain_collocations(rows, 30, 200)
    assert len(expected) > 100
    assert {tuple(r) for r in collocations.collocations(docs, top=200).collect()} == expected
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(collocations, "RANGE_BYTES", 5_000)
    assert {tuple(r) for r in collocations.collocations(docs, top=200).collect()} == expected


def test_whole_tables(spark, odd):
    folder = odd
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    assert {tuple(r) for r in queries.sticky_phrases(spark, folder).collect()} == plain_collocations(rows, 30, 2000)
    distinct = {i: text for i, text, _ in rows}
    if len(distinct) == len(rows) and len(dict(items)) == len(items):
        assert {tuple(r) for r in queries.documents_for_items(spark, folder).collect()} == plain_search(rows, items)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "the")], "item_id int, text string")
    assert none.select(repetition.repetition(F.col("text"))).collect() == []
    assert lexical_search.search(none, items).collect() == []
    assert lexical_search.search(docs, items.limit(0)).collect() == []
    assert collocations.collocations(none).collect() == []


def test_regrouped_keeps_every_row():
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"text": ["a" * n for n in (3, 0, 50, 1, 1, 1)] + [None]})
    tables = list(words.regrouped(iter([batch, batch]), 5))
    assert [t for table in tables for t in table["text"].to_pylist()] == batch["text"].to_pylist() * 2
