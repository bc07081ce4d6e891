"""A text classifier on learned vectors of words and character n-grams.

Every word, every pair of words and every run of three or four bytes inside a word,
with the spaces around it, has a learned vector, found by hash. A document is the mean of its vectors, and a
softmax layer on that mean gives the class probabilities. Plain stochastic gradient
descent in numpy learns both from a bounded sample of labelled documents.

The output is linear in the mean, so scoring multiplies the two layers beforehand: a
document costs one table lookup for each feature, whatever the vectors' length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skiplens.llm.labelled import is_held_out, training_sample
from skiplens.llm.words import WHITESPACE, Words, mix, slices, split_words

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
# Lengths of the character runs in bytes, four at most, with the factors of their hashes.
GRAM_FACTORS = {3: 0x9E3779B1, 4: 0x85EBCA77}
TRAINING_ROWS = 6000
KEEP_FROM = 0.3


def subwords(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket numbers of all features of one kind, and where each text's begin."""
    hashes = words.hashes()
    yield (hashes & np.uint64(BUCKETS - 1)).astype(np.int32), words.first
    # A pair goes by the difference of its hashes, so a repeated word is one feature, whichever it is.
    begin, _ = words.windows(hashes, 2)
    yield (mix(hashes[begin + 1] - hashes[begin]) & np.uint64(BUCKETS - 1)).astype(np.int32), np.searchsorted(begin, words.first)
    space = WHITESPACE[words.data]
    text = np.where(space, np.uint8(32), words.data).astype(np.uint32)
    for size, factor in GRAM_FACTORS.items():
        count = len(text) - size + 1
        if count <= 0:
            continue
        grams, inside = text[:count].copy(), np.ones(count, bool)
        for k in range(1, size):
            grams |= text[k : k + count] << np.uint32(8 * k)
            if k < size - 1:
                inside &= ~space[k : k + count]
            # A run may not reach from one text into the next.
            across = words.offsets[1:-1] - k
            inside[across[(across >= 0) & (across < count)]] = False
        at = np.flatnonzero(inside)
        grams *= np.uint32(factor)
        grams >>= np.uint32(32 - BUCKET_BITS)
        yield grams[at], np.searchsorted(at, words.offsets)


@dataclass
class SubwordClassifier:
    """``weights[c, b]`` is what a feature in bucket ``b`` adds to class ``c`` over the first class."""

    classes: list
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, words: Words) -> np.ndarray:
        """A row of class probabilities for each text; one without features gets the bias alone."""
        totals = np.zeros((len(words.first) - 1, len(self.classes)))
        counts = np.zeros(len(totals))
        for buckets, first in subwords(words):
            counts += np.diff(first)
            # Only differences between classes matter, so the first class stays at 0.
            for c in range(1, len(self.classes)):
                sums = np.zeros(len(buckets) + 1)
                np.cumsum(self.weights[c][buckets], out=sums[1:], dtype=np.float64)
                totals[:, c] += sums[first[1:]] - sums[first[:-1]]
        return _softmax(totals / np.maximum(counts, 1)[:, None] + self.bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit(texts: pa.Array, labels: list, size: int = 16, epochs: int = 6, rate: float = 0.5, seed: int = 1) -> SubwordClassifier:
    """Learn from parallel texts and labels; without rows, one class 0 takes every text."""
    classes = sorted(set(labels)) or [0]
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    output, bias = np.zeros((size, len(classes)), np.float32), np.zeros(len(classes), np.float32)
    rows = []
    for part in slices(pa.record_batch([texts], names=["text"]), "text"):
        kinds = list(subwords(split_words(part.column(0))))
        for i in range(part.num_rows):
            found, counts = np.unique(np.concatenate([b[f[i] : f[i + 1]] for b, f in kinds]), return_counts=True)
            rows.append((found, np.minimum(counts, 65535).astype(np.uint16)))
    targets = np.searchsorted(classes, labels)
    steps, step = epochs * len(rows), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            found, counts = rows[i]
            share = counts / np.float32(max(1, counts.sum()))
            pace = rate * (1 - step / steps)
            step += 1
            mean = share @ vectors[found]
            error = _softmax(mean @ output + bias)
            error[targets[i]] -= 1
            back = output @ error
            output -= pace * np.outer(mean, error)
            bias -= 0.02 * pace * error
            # Each vector moves by its share of the document, relative to the largest one.
            vectors[found] -= pace * np.outer(share / share.max(initial=1e-9), back)
    output, bias = output - output[:, :1], bias - bias[0]
    return SubwordClassifier(classes, np.ascontiguousarray((vectors @ output).T, np.float32), bias)


def with_probabilities(docs: DataFrame, model: SubwordClassifier, column: str, text_col: str = "text") -> DataFrame:
    """Add ``column``, the array of class probabilities of each whole text."""
    docs = docs.drop(column)
    schema = T.StructType([*docs.schema.fields, T.StructField(column, T.ArrayType(T.DoubleType()))])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for part in slices(batch, text_col):
                found = shared.value.probabilities(split_words(part.column(text_col)))
                yield pa.record_batch([*part.columns, pa.array(found.tolist(), pa.list_(pa.float64()))], names=[*part.schema.names, column])

    return docs.mapInArrow(batches, schema)


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most_rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that a document has label 1.

    The classifier learns from at most ``most_rows`` labelled documents outside the
    held-out fold and reads nothing but the text. A null or empty text gets the score
    of a text without features; repeated rows score alike; a column named ``score`` is
    replaced. Without any labels 0 and 1 to tell apart, every score is 1 where only 1
    was seen and 0 otherwise. An empty table gives an empty result.
    """
    sample = training_sample(docs, labels, label, most_rows, id_col, text_col)
    model = fit(sample.column("text").combine_chunks(), sample.column("label").to_pylist())
    found = with_probabilities(docs.drop("score"), model, "__classes", text_col)
    score = F.col("__classes")[model.classes.index(1)] if 1 in model.classes else F.lit(0.0)
    return found.withColumn("score", score).drop("__classes")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score and whether it reaches the threshold for keeping it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_quality(docs, labels).select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
