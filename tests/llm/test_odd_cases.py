"""Corpus operators on rows made up to be odd: long headers, clashing columns, new letters, copies."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from tocoline.llm import archives, decontaminate, exact_dedup, labelled, quality, sharding, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def test_long_http_headers_are_not_payload(spark, tmp_path):
    head = b"HTTP/1.1 200 OK\r\nX-Long: " + b"x" * 70_000 + b"\r\n\r\n"
    blocks = [head + b"body", b"HTTP/1.1 200 OK\r\n\r\n", b"no headers", b"HTTP/1.1 without an end", b""]
    version = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
    data = b"filedesc://f 0.0.0.0 20010203040506 text/plain %d\n" % len(version) + version
    for i, block in enumerate(blocks):
        data += b"\nhttp://e/%d 192.0.2.1 20010203040506 text/html %d\n" % (i, len(block)) + block
    (tmp_path / "a.arc").write_bytes(data)
    rows = archives.read_arc(spark, str(tmp_path)).orderBy("position").collect()
    assert [bytes(r.payload) for r in rows] == [b"body", b"", b"no headers", b"HTTP/1.1 without an end", b""]
    assert bytes(rows[0].http_headers) == head


def test_filters_keep_columns_with_any_name(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(1, "same text", "a", "b"), (2, "same text", "c", "d"), (3, f"x {passage}", None, "f"), (None, None, "g", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash string, digest string")
    items = spark.createDataFrame([("i", passage)], "item_id string, text string")
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, None}
    clean = decontaminate.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and {r.text_hash for r in clean.collect()} == {"a", "c", "g"}


def plain_contamination(texts, items, window=10):
    def words(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    windows = defaultdict(set)
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - window + 1) if found else 0):
            windows[tuple(found[i : i + window])].add(str(item))
    out = {}
    for doc, text in texts.items():
        found, hit, held = words(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(found) - length + 1):
                if (some := tuple(found[i : i + length])) in windows:
                    hit |= set(range(i, i + length))
                    held |= windows[some]
        ids = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        out[doc] = (len(found), len(hit), len(held), ids, bool(hit))
    return out


def test_contamination_equals_a_direct_search(spark):
    pick = random.Random(4)
    vocabulary = ["The", "naïve", "x1", *(f"w{i}" for i in range(60))]
    items = [(i, " ".join(pick.choices(vocabulary, k=pick.choice([1, 2, 3, 9, 10, 11, 40])))) for i in range(30)]
    items += [(30, None), (31, "?!"), (32, items[5][1])]
    texts = {0: None, 1: "", 2: items[3][1]}
    for i in range(3, 80):
        parts = [" ".join(pick.choices(vocabulary, k=pick.randrange(0, 200)))]
        for _ in range(pick.randrange(4)):
            found = pick.choice(items)[1] or "-"
            parts += [found, " ".join(pick.choices(vocabulary, k=pick.randrange(0, 130)))]
        texts[i] = ", ".join(parts)
    texts[80] = " ".join([*pick.choices(vocabulary, k=30_000), items[7][1]])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.contamination(docs, asked).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == plain_contamination(texts, items)


def test_equal_texts_share_a_shard(spark):
    rows = [(i, f"text {i % 37}" if i % 3 else "everywhere") for i in range(3000)] + [(3000, None), (3001, "")]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    assert len(placed) == len(rows)
    shards, slots, texts = defaultdict(set), defaultdict(list), dict(rows)
    for r in placed:
        shards[texts[r.doc_id] or ""].add(r.shard)
        slots[r.shard].append(r.slot)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 8
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_distinct_texts_are_even(spark):
    rows = [(i, "x" * (i * 7919 % 500)+ str(i)) for i in range(20_000)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 24)
    sizes = Counter()
    for r in placed.collect():
        sizes[r.shard] += r.size
    assert len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) <= 2 * 508


@pytest.mark.parametrize("model,score", [(toxicity, toxicity.toxicity), (quality, quality.quality)])
def test_scores_of_odd_texts(spark, model, score):
    from pyspark.sql import functions as F

    texts = ["good words here", "bad words there", None, "", " ", "good " * 50_000, "\x00", "good words here"]
    docs = spark.createDataFrame(list(enumerate(texts * 5)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(20)] + [(None, None, None)], "doc_id long, mark int, lang string")
    sample = labelled.training_sample(docs, labels, "mark", F.lit(False), 100)
    fitted = model.fit(sample)
    scores = docs.select("doc_id", score(F.col("text"), fitted).alias("s")).collect()
    assert len(scores) == len(texts) * 5 and all(0 <= r.s <= 1 for r in scores)
    assert docs.limit(0).select(score(F.col("text"), fitted)).collect() == []
