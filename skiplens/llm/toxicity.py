"""A toxicity classifier that a mention of a group doesn't sway.

The score of a document is a logistic function of the words, word pairs and stems it
holds, each counted once however long the text is. Training swaps identity terms in labelled
texts ("muslim" for "christian") and penalises every change of score that a swap
brings, so insults keep their weight and neutral mentions of a group get none.
A first fit with an absolute penalty picks the terms that matter; a second one, on those
alone, sets their weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skiplens.llm.labelled import is_held_out, training_sample
from skiplens.llm.words import PUNCTUATION, Lookup, run_hashes, slices, split_words

TRAINING_ROWS = 10000
TOXIC_FROM = 0.5
# A longer word also counts by its beginning, so that its inflections share a weight.
STEM_BYTES = 5

# Identity terms that may stand for each other in a sentence.
IDENTITY_TERMS = [
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["gay", "lesbian", "bisexual", "transgender", "straight"],
    ["black", "white", "asian", "latino", "arab"],
    ["woman", "man"],
    ["women", "men"],
    ["girls", "boys"],
    ["immigrants", "refugees", "locals"],
    ["disabled", "deaf", "blind", "autistic"],
]


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, word pairs and stems, and the number of the text each is in."""
    words = split_words(texts, PUNCTUATION, lower=True)
    single, owner = words.hashes(), words.owner()
    begin, pairs = words.windows(single, 2)
    long = np.flatnonzero(words.ends - words.starts > STEM_BYTES)
    stems = run_hashes(words.data + np.uint64(1), words.starts[long], words.starts[long] + STEM_BYTES)
    return np.concatenate([single, pairs, stems]), np.concatenate([owner, owner[begin], owner[long]])


def _present(texts: pa.Array, known: Lookup) -> tuple[np.ndarray, np.ndarray]:
    """Each known term of each text once: numbers of texts and of terms, in order."""
    found, width, done = [np.zeros(0, np.int64)], len(known.keys) + 1, 0
    for part in slices(pa.record_batch([texts], names=["text"]), "text"):
        hashes, owner = terms(part.column(0))
        at, number = known.find(hashes)
        found.append(np.unique((owner[at] + done) * np.int64(width) + number))
        done += part.num_rows
    both = np.concatenate(found)
    return both // width, both % width


def swapped(text: str, groups: list[list[str]] = IDENTITY_TERMS) -> list[str]:
    """The text with each identity term exchanged for the others of its group in turn."""
    other = {term: group[i + 1 :] + group[:i] for group in groups for i, term in enumerate(group)}
    found = re.compile(r"\b(" + "|".join(map(re.escape, other)) + r")\b", re.IGNORECASE)
    present = {m.lower() for m in found.findall(text)}
    turns = max((len(other[term]) for term in present), default=0)
    return [found.sub(lambda m, k=k: (others := other[m[0].lower()])[k % len(others)], text) for k in range(turns)]


@dataclass
class ToxicityModel:
    known: Lookup
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        text, term = _present(texts, self.known)
        return 1 / (1 + np.exp(-self.bias - np.bincount(text, self.weights[term], len(texts))))


def _descend(rows: tuple[np.ndarray, np.ndarray], labels: np.ndarray, swaps: tuple[np.ndarray, np.ndarray, np.ndarray], width: int, fairness: float, sparse: float, smooth: float, steps: int) -> tuple[np.ndarray, float]:
    """Minimise the logistic loss plus the penalties, with a pace of its own for each weight."""
    (text, term), (swap, changed, sign) = rows, swaps
    weights, past = np.zeros(width + 1), np.full(width + 1, 1e-12)
    count, pairs = max(1, len(labels)), max(1, len(np.unique(swap)))
    # Both labels weigh alike, however rare one is.
    share = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)) if len(labels) else labels
    for _ in range(steps):
        scores = weights[-1] + np.bincount(text, weights[term], len(labels))
        error = share * (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels)
        slope = np.r_[np.bincount(term, error[text], width) / count + smooth * weights[:-1], error.sum() / count]
        if len(swap):
            change = np.bincount(swap, sign * weights[changed])
            slope[:-1] += 2 * fairness / pairs * np.bincount(changed, sign * change[swap], width)
        past = 0.9 * past + 0.1 * slope**2
        pace = 0.1 / np.sqrt(past)
        weights -= np.minimum(pace, 1000) * slope
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - np.minimum(pace, 1000)[:-1] * sparse, 0)
    return weights[:-1], float(weights[-1])


def fit(texts: pa.Array, labels: list[int], groups: list[list[str]] = IDENTITY_TERMS, fairness: float = 10.0, least_texts: int = 5, sparse: float = 3e-3, steps: int = 150) -> ToxicityModel:
    """Learn from parallel texts and labels; ``fairness`` weighs the penalty on swaps.

    Terms in fewer than ``least_texts`` training texts are left out.
    """
    labels = np.array(labels, float)
    seen = [np.zeros(0, np.uint64)]
    for part in slices(pa.record_batch([texts], names=["text"]), "text"):
        hashes, owner = terms(part.column(0))
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        seen.append(hashes[np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])]] if len(hashes) else hashes)
    # Sorted in place: this is the largest array that training holds.
    every = np.concatenate(seen)
    del seen
    every.sort()
    first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]]) if len(every) else np.zeros(0, np.int64)
    known = Lookup(every[first[np.diff(np.r_[first, len(every)]) >= least_texts]])
    del every, first

    pairs = [(text, other) for text in texts.to_pylist() for other in swapped(text or "", groups)]
    for stage in ({"sparse": sparse, "smooth": 0.0}, {"sparse": 0.0, "smooth": 1e-4}):
        rows = _present(texts, known)
        before, after = (_present(pa.array([p[k] for p in pairs], pa.string()), known) for k in (0, 1))
        swaps = np.r_[before[0], after[0]], np.r_[before[1], after[1]], np.r_[-np.ones(len(before[0])), np.ones(len(after[0]))]
        weights, bias = _descend(rows, labels, swaps, len(known.keys), fairness, steps=steps, **stage)
        kept = weights != 0
        if stage["sparse"]:
            known = Lookup(known.keys[kept])
    return ToxicityModel(known, weights, bias)


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most_rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that a document has label 1.

    The classifier learns from at most ``most_rows`` labelled documents outside the
    held-out fold and reads nothing but the text. A null or empty text gets the score
    of a text without known terms; repeated rows score alike; a column named ``score``
    is replaced. An empty table gives an empty result; without labels all scores are 0.5.
    """
    sample = training_sample(docs, labels, label, most_rows, id_col, text_col)
    model = fit(sample.column("text").combine_chunks(), sample.column("label").to_pylist())
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for part in slices(batch, text_col):
                yield pa.record_batch([*part.columns, pa.array(shared.value.scores(part.column(text_col)))], names=[*part.schema.names, "score"])

    return docs.mapInArrow(batches, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score and whether it counts as toxic."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_toxicity(docs, labels).select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
