"""Find benchmark texts in training documents, even with some words replaced.

Spaced seeds find candidates: a mask picks six words of a run of eight and ignores the
others, so a replaced word spoils only the seeds that look at it. The hashes of the
benchmark's seeds join those of every document; around each match the two texts are
laid side by side and compared word by word. Items too short for these masks get their own,
over the whole item.

The benchmark is read in blocks of a bounded number of words. Each block goes to every
task and the documents are searched where they lie, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skiplens.llm.words import PUNCTUATION, Lookup, Words, slices, split_words

# Places of the words that a seed looks at. With any two of thirteen words replaced,
# one of these two masks still fits somewhere in the rest.
MASKS = [(0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7)]
LEAST_WORDS = 13
LEAST_SHARE = 0.8
BLOCK_WORDS = 500_000
_SPAN = 8
_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, (len(MASKS), len(MASKS[0])), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def seeds(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the seeds of all masks, each inside one text."""
    last = np.repeat(words.first[1:], np.diff(words.first))
    begin = np.flatnonzero(np.arange(len(hashes)) + _SPAN <= last)
    found = []
    for mask, factors in zip(MASKS, _FACTORS):
        keys = np.zeros(max(0, len(hashes) - _SPAN + 1), np.uint64)
        for place, factor in zip(mask, factors):
            keys += hashes[place : place + len(keys)] * factor
        found.append(keys[begin])
    return np.tile(begin, len(MASKS)), np.concatenate(found)


def words_needed(size: int) -> int:
    """How many words of a run of ``size`` must be equal; all of them if a seed is longer."""
    return size if size < _SPAN else math.ceil(round(LEAST_SHARE * size, 9))


def short_masks(size: int) -> list[range]:
    """Masks over a whole item of ``size`` words. They share no word, and there is one more
    of them than words may be replaced, so one always fits."""
    parts = size - words_needed(size) + 1
    return [range(part, size, parts) for part in range(parts)]


def short_seeds(words: Words, hashes: np.ndarray, size: int, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the seeds of :func:`short_masks`, at every run of ``size``
    words inside one text or only where it is the ``whole`` text."""
    begin, end = words.first[:-1], words.first[1:]
    if whole:
        begin = begin[end - begin == size]
    else:
        begin = np.flatnonzero(np.arange(len(hashes)) + size <= np.repeat(end, end - begin))
    found = []
    for mask in short_masks(size):
        factors = np.random.default_rng((size, mask.start)).integers(0, 1 << 63, len(mask), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        keys = np.zeros(len(begin), np.uint64)
        for place, factor in zip(mask, factors):
            keys += hashes[begin + place] * factor
        found.append(keys)
    return np.tile(begin, len(found)), np.concatenate(found)


class BenchmarkBlock:
    """Some benchmark texts with an index of their seeds."""

    def __init__(self, ids: list, texts: list[str]):
        words = split_words(pa.array(texts, pa.string()), PUNCTUATION, lower=True)
        self.ids, self.first, self.hashes, self.owner = ids, words.first, words.hashes(), words.owner()
        sizes = np.diff(words.first)
        self.short = np.unique(sizes[(sizes > 0) & (sizes < LEAST_WORDS)]).tolist()
        places, keys = self._seeds(words, self.hashes, whole=True)
        order = np.argsort(keys, kind="stable")
        self.places, self.lookup = places[order], Lookup(keys)
        self.edges = np.searchsorted(keys[order], self.lookup.keys, side="left"), np.searchsorted(keys[order], self.lookup.keys, side="right")

    def _seeds(self, words: Words, hashes: np.ndarray, whole: bool) -> tuple[np.ndarray, np.ndarray]:
        every = [seeds(words, hashes), *(short_seeds(words, hashes, size, whole) for size in self.short)]
        return np.concatenate([places for places, _ in every]), np.concatenate([keys for _, keys in every])

    def leaks(self, words: Words) -> list[tuple[int, int, int, int, int]]:
        """Text number, item number, first word, end and equal words of each leak.

        An item counts once for each text, where most of its words are equal.
        """
        hashes, owner = words.hashes(), words.owner()
        begin, keys = self._seeds(words, hashes, whole=False)
        at, number = self.lookup.find(keys)
        lined_up = {
            (int(owner[start]), int(self.owner[place]), int(start - place))
            for start, low, high in zip(begin[at], self.edges[0][number], self.edges[1][number])
            for place in self.places[low:high]
        }
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, shift in lined_up:
            low = max(self.first[item], words.first[text] - shift)
            high = min(self.first[item + 1], words.first[text + 1] - shift)
            equal = self.hashes[low:high] == hashes[low + shift : high + shift]
            least = min(LEAST_WORDS, int(self.first[item + 1] - self.first[item]))
            sums = np.r_[0, np.cumsum(equal)]
            close = np.flatnonzero(sums[least:] - sums[: len(sums) - least] >= words_needed(least)) if len(equal) >= least else []
            if len(close):
                start, end = int(close[0]), int(close[-1]) + least
                place = int(low + shift - words.first[text])
                found = (int(sums[end] - sums[start]), -place - start, place + end)
                best[text, item] = max(best.get((text, item), found), found)
        return sorted((text, item, -start, end, same) for (text, item), (same, start, end) in best.items())


def benchmark_blocks(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", block_words: int = BLOCK_WORDS) -> Iterator[BenchmarkBlock]:
    """The distinct benchmark texts with words, about ``block_words`` words at a time."""
    ids, texts, words = [], [], 0
    items = benchmark.filter(F.col(text_col).isNotNull()).groupBy(F.col(text_col).alias("text")).agg(F.min(item_col).alias("item"))
    for text, item in items.toLocalIterator():
        count = len(split_words(pa.array([text]), PUNCTUATION).starts)
        if not count:
            continue
        if words and words + count > block_words:
            yield BenchmarkBlock(ids, texts)
            ids, texts, words = [], [], 0
        ids.append(item)
        texts.append(text)
        words += count
    if ids:
        yield BenchmarkBlock(ids, texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Benchmark items that documents hold, one row for each document and item.

    An item is found where a run of 13 of its words (or all, if it has fewer) equals
    the document's in four fifths of the places or more; case and punctuation don't
    count. Returns ``id_col``, ``item_col``, the span ``first_word`` to ``end_word``
    in the document and the number of ``equal_words`` in it.

    Null and empty texts hold nothing, and items without words are held by none. Items
    under eight words must stand in a document word for word, so leave out those that are
    common phrases. Of equal items the one with the smallest id counts. Repeated rows each report their leaks. Empty tables give an empty result.
    """
    rows = docs.select(id_col, text_col)
    item_type = benchmark.schema[item_col].dataType
    schema = T.StructType([rows.schema[id_col], T.StructField(item_col, item_type), *(T.StructField(n, T.IntegerType()) for n in ("first_word", "end_word", "equal_words"))])
    spark, found = docs.sparkSession, None
    for block in benchmark_blocks(benchmark, item_col, text_col, block_words):
        shared = spark.sparkContext.broadcast(block)

        def batches(parts: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in parts:
                for part in slices(batch, text_col):
                    leaks = shared.value.leaks(split_words(part.column(1), PUNCTUATION, lower=True))
                    if leaks:
                        text, item, *spans = zip(*leaks)
                        items = pa.array([shared.value.ids[i] for i in item])
                        yield pa.record_batch([part.column(0).take(pa.array(text)), items, *(pa.array(x, pa.int32()) for x in spans)], names=schema.names)

        leaks = rows.mapInArrow(batches, schema)
        found = leaks if found is None else found.unionAll(leaks)
    return found if found is not None else spark.createDataFrame([], schema)


def drop_leaking(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents that hold no benchmark item, by the rule of :func:`find_leaks`."""
    schema = docs.schema
    for block in benchmark_blocks(benchmark, item_col, text_col, block_words):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def batches(parts: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in parts:
                for part in slices(batch, text_col):
                    clean = np.ones(part.num_rows, bool)
                    clean[[leak[0] for leak in shared.value.leaks(split_words(part.column(text_col), PUNCTUATION, lower=True))]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(batches, schema)
    return docs


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it lies."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
