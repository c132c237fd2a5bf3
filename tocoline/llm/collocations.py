"""Collocations: phrases whose words occur together far more often than apart.

All counts come from one stream of word runs in prefix order. Tasks sort the runs of
up to four words that start at each word and count equal ones. The runs are dealt by
range, so those that begin with the same words lie side by side and one pass over them
counts every phrase of one to four words. A phrase that goes on in the next range is
counted in parts, so a word or phrase that is everywhere costs no task more than its
range. The phrases that are frequent enough, few beside the text, are then joined, as
sorted streams, to the counts of their first parts, of their last parts, and of the
phrases that extend them by a word on either side.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocoline import work_dir
from tocoline.llm import words

LONGEST = 4
# Bytes of text whose runs are sorted together, and whose runs make up a range, about.
CHUNK_BYTES = 12 << 20
RANGE_BYTES = 16 << 20
# Documents, about, in the sample that places the borders of ranges, and runs taken of each;
# borders change no result.
SAMPLE_DOCUMENTS = 4000
SAMPLE_RUNS = 32

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_OUTSIDE = _BREAK | np.isin(np.arange(256), list(b" \t"))
_RUNS = "lang string, range int, vocabulary array<binary>, runs binary, counts binary"

Run = tuple[bytes, ...]


def _runs(texts: list[bytes]) -> tuple[np.ndarray, pa.BinaryArray]:
    """The up to four words from each word to the end of its piece, and the vocabulary.

    Words are numbers from 1 in byte order; 0 stands for no word.
    """
    data, _ = words.joined([t.translate(_LOWER) for t in texts])
    starts, ends = words.word_spans(data, _OUTSIDE)
    codes, vocabulary = words.span_codes(data, _OUTSIDE, starts, ends)
    order = pc.array_sort_indices(vocabulary)
    number = np.empty(len(vocabulary), np.uint32)
    number[order] = np.arange(1, len(vocabulary) + 1)
    piece = np.searchsorted(np.flatnonzero(_BREAK[data]), starts)
    runs = np.zeros((LONGEST, len(starts)), np.uint32)
    runs[0] = number[codes]
    for i in range(1, LONGEST):
        runs[i, :-i] = np.where(piece[i:] == piece[:-i], runs[0, i:], 0)
    return runs, vocabulary.take(order)


def _counted(runs: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs in prefix order, and how often each occurs."""
    wide = runs.astype(np.uint64)
    first, second = wide[0] << np.uint64(32) | wide[1], wide[2] << np.uint64(32) | wide[3]
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.ones(len(order), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    starts = np.flatnonzero(new)
    if counts is None:
        sums = np.diff(np.append(starts, len(order)))
    else:
        sums = np.add.reduceat(counts[order], starts) if len(starts) else counts
    return runs[:, order[starts]], sums


def _places(runs: np.ndarray, vocabulary: pa.BinaryArray, borders: list[Run]) -> list[int]:
    """How many of ``runs``, which are in prefix order, come before each border."""
    texts = vocabulary.to_pylist() if borders else []
    places = []
    for border in borders:
        low, high = 0, runs.shape[1]
        for column, word in zip(runs, border):
            at = bisect_left(texts, word)
            known = at < len(texts) and texts[at] == word
            span, number = column[low:high], np.uint32(at + 1)
            high = low + int(np.searchsorted(span, number, "right" if known else "left"))
            low += int(np.searchsorted(span, number, "left"))
            if low == high:
                break
        places.append(low)
    return places


def _by_lang(table: pa.Table) -> Iterator[tuple[str, list[bytes]]]:
    texts = defaultdict(list)
    for lang, text in zip(table.column("lang").to_pylist(), table.column("text").cast(pa.binary()).to_pylist()):
        texts[lang].append(text)
    yield from texts.items()


def _borders(docs: DataFrame, ranges: int, size: int) -> dict[str, list[Run]]:
    """For each language, runs that cut the runs of its documents into even ranges.

    They come from a sample of about ``SAMPLE_DOCUMENTS`` documents. Each is as likely to
    be in it as it is long, so equally many runs of each stand for all ``size`` bytes.
    """

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, weight in zip(batch.column("text"), batch.column("weight").to_pylist()):
                runs, vocabulary = _runs([text.as_py().encode()])
                step = max(1, int(runs.shape[1] / (SAMPLE_RUNS * max(weight, 1))))
                found.append([vocabulary.take(pa.array(r[r > 0] - 1)).to_pylist() for r in runs[:, ::step].T])
            runs = pa.array(found, pa.list_(pa.list_(pa.binary())))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), runs], ["lang", "runs"])

    weight = F.octet_length("text") * F.lit(SAMPLE_DOCUMENTS / max(size, 1))
    sample = docs.select("lang", "text", weight.alias("weight")).where(F.rand(1) < F.col("weight"))
    found = defaultdict(list)
    for lang, runs in sample.mapInArrow(some, "lang string, runs array<array<binary>>").collect():
        found[lang] += [tuple(map(bytes, run)) for run in runs]
    step = max(1, sum(map(len, found.values())) // ranges)
    return {lang: sorted(set(sorted(runs)[step::step])) for lang, runs in found.items()}


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Phrases of one to four words that occur ``least`` times or more in a language.

    ``docs`` has ``lang`` and ``text``, neither null. Returns ``lang``, ``phrase``,
    ``length`` (in words) and ``a``, the occurrences; the phrase of no words counts all words.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    at_least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    borders = _borders(docs, max(size // RANGE_BYTES, at_least), size)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in words.regrouped(batches, CHUNK_BYTES):
            for lang, texts in _by_lang(table):
                runs, vocabulary = _runs(texts)
                runs, counts = _counted(runs)
                places = [0, *_places(runs, vocabulary, borders.get(lang, [])), len(counts)]
                for i, (start, end) in enumerate(zip(places, places[1:])):
                    if start < end:
                        yield packed(lang, i, vocabulary, runs[:, start:end], counts[start:end])

    def packed(lang: str, i: int, vocabulary: pa.BinaryArray, runs: np.ndarray, counts: np.ndarray):
        used = np.zeros(len(vocabulary) + 1, bool)
        used[runs] = used[0] = True
        numbers = (np.cumsum(used) - 1).astype(np.uint32)[runs]
        texts = vocabulary.take(pa.array(np.flatnonzero(used)[1:] - 1)).to_pylist()
        row = {"lang": lang, "range": i, "vocabulary": texts}
        row |= {"runs": numbers.tobytes(), "counts": counts.astype(np.uint32).tobytes()}
        return pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema(
        [("lang", pa.string()), ("range", pa.int32()), ("vocabulary", pa.list_(pa.binary())),
         ("runs", pa.binary()), ("counts", pa.binary())]
    )

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, runs, counts = [], [], []
        for batch in batches:
            for i in range(batch.num_rows):
                texts.append(batch.column("vocabulary")[i].values)
                part = np.frombuffer(batch.column("runs")[i].as_py(), np.uint32)
                runs.append(part.reshape(LONGEST, -1))
                counts.append(np.frombuffer(batch.column("counts")[i].as_py(), np.uint32))
        coded = pa.concat_arrays(texts).dictionary_encode()
        order = pc.array_sort_indices(coded.dictionary)
        number = np.empty(len(order), np.uint32)
        number[order] = np.arange(1, len(order) + 1)
        numbers, at = number[coded.indices.to_numpy()], 0
        for i, part in enumerate(texts):  # the parts' numbers become those of all words
            own = np.concatenate([np.zeros(1, np.uint32), numbers[at : at + len(part)]])
            runs[i], at = own[runs[i]], at + len(part)
        merged, sums = _counted(np.concatenate(runs, axis=1), np.concatenate(counts).astype(np.int64))
        yield phrases(key[0].as_py(), merged, sums, coded.dictionary.take(order))

    def phrases(lang: str, runs: np.ndarray, counts: np.ndarray, vocabulary: pa.BinaryArray) -> pa.RecordBatch:
        found, lengths, totals = [b""], [0], [int(counts.sum())]
        new = np.zeros(runs.shape[1], bool)
        new[0] = True
        for length in range(1, LONGEST + 1):
            new[1:] |= runs[length - 1, 1:] != runs[length - 1, :-1]
            starts = np.flatnonzero(new)
            sums = np.add.reduceat(counts, starts)
            keep = sums >= least
            keep[[0, -1]] = True  # these may go on in the ranges beside this one
            keep &= runs[length - 1, starts] > 0
            texts = [vocabulary.take(pa.array(r[starts[keep]] - 1)).to_pylist() for r in runs[:length]]
            found += map(b" ".join, zip(*texts))
            lengths += [length] * int(keep.sum())
            totals += sums[keep].tolist()
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.binary()).cast(pa.string()),
             pa.array(lengths, pa.int32()), pa.array(totals, pa.int64())],
            ["lang", "phrase", "length", "a"],
        )

    counted = (
        docs.mapInArrow(sort, _RUNS)
        .groupBy("lang", "range")
        .applyInArrow(merge, "lang string, phrase string, length int, a long")
    )
    sums = counted.groupBy("lang", "phrase", "length").agg(F.sum("a").alias("a"))
    return sums.where((F.col("a") >= least) | (F.col("length") == 0))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how firmly they stick together.

    ``docs`` has ``text`` and ``lang``; a null language is ``und`` and a null text has no
    words. Texts are put in lower case (A-Z) and cut at punctuation and line ends into
    pieces, those at spaces and tabs into words. Phrases lie within pieces and count with
    every occurrence, so repeated rows count as often as they occur. A phrase seen ``a``
    times, at least ``least``, is cut in two where that scores lowest: 2,000,000 * a /
    (l + r), rounded down, with the parts seen ``l`` and ``r`` times. Phrases are left out
    if a longer one holds four fifths of their occurrences.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``. Phrases with equal scores rank by ``a``, then by their bytes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    path = work_dir(spark, "phrases")
    phrase_counts(texts, least).write.parquet(path)
    counts = spark.read.parquet(path)

    cuts = counts.where("length > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "tail", F.expr("substring_index(phrase, ' ', k - length)")
    )
    heads = counts.selectExpr("lang", "phrase as head", "a as l").hint("merge")
    tails = counts.selectExpr("lang", "phrase as tail", "a as r").hint("merge")
    parts = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
    # decimals, as the product may pass 64 bits
    score = F.expr("(cast(2000000 as decimal(7)) * cast(a as decimal(19))) div cast(l + r as decimal(20))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    scored = parts.groupBy("lang", "phrase", "length", "a").agg(lowest.alias("cut"))

    # A longer phrase's parts without its last and its first word hold it as often as any.
    longer = cuts.where("length > 2")
    within = longer.where("k = length - 1").selectExpr("lang", "head as phrase", "a as held")
    within = within.unionAll(longer.where("k = 1").selectExpr("lang", "tail as phrase", "a as held"))
    within = within.groupBy("lang", "phrase").agg(F.max("held").alias("held")).hint("merge")
    own = scored.join(within, ["lang", "phrase"], "left").where("held is null or 100 * held < 80 * a")

    # Each language's best are found in parts first, so that no task sorts all its phrases.
    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    few = own.withColumn("_place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best)))
    ranked = few.where(F.col("_place") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))
    )
    totals = counts.where("length = 0").selectExpr("lang", "a as n")
    ranked = ranked.where(F.col("rank") <= top).join(totals, "lang")
    return ranked.selectExpr(
        "lang", "cast(rank as long) as rank", "phrase", "a", "cut.l as l", "cut.r as r", "n", "cut.score as score"
    )
