"""Rates at which to draw documents so that domains get set shares of the tokens.

A document may belong to several domains in part, as a page in two languages does, and
its own label may be missing or wrong. A classifier learned from labelled documents
therefore gives each one a probability for every domain, and counts its tokens towards
all of them in that proportion. Projected gradient steps then solve the nonnegative
least-squares problem for the rates: each step is one distributed sum over the
documents, of as many numbers as there are domains.

Among all rates that meet the targets, the steps lead to those nearest to 1, with every
token weighing alike; a document's rate follows from its domains, not its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skiplens.llm.labelled import training_sample
from skiplens.llm.quality_classifier import SubwordClassifier, fit
from skiplens.llm.storage import stored
from skiplens.llm.words import slices, split_words

TRAINING_ROWS = 2000
# Documents to learn a domain from that the common sample misses.
RARE_ROWS = 20
STEPS = 20
RESULTS = ["tokens", "domain_shares", "rate"]
# Shares of the tokens that each language is to have in the mixture.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def with_domain_shares(docs: DataFrame, model: SubwordClassifier, text_col: str = "text") -> DataFrame:
    """Add ``tokens``, the number of words, and ``domain_shares``, the class probabilities."""
    schema = T.StructType([*docs.schema.fields, T.StructField("tokens", T.LongType()), T.StructField("domain_shares", T.ArrayType(T.DoubleType()))])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for part in slices(batch, text_col):
                words = split_words(part.column(text_col))
                shares = shared.value.probabilities(words).tolist()
                yield pa.record_batch([*part.columns, pa.array(np.diff(words.first)), pa.array(shares, pa.list_(pa.float64()))], names=schema.names)

    return docs.mapInArrow(batches, schema)


def _rate(steps: list[np.ndarray]) -> Column:
    """The rate after these steps from 1, never below 0."""
    rate = F.lit(1.0)
    for step in steps:
        rate = F.greatest(F.lit(0.0), rate - sum(F.col("domain_shares")[k] * float(x) for k, x in enumerate(step)))
    return rate


def fit_rates(shared: DataFrame, targets: np.ndarray, most_steps: int = STEPS, close: float = 1e-6) -> list[np.ndarray]:
    """Steps for :func:`_rate` that bring the expected token shares to ``targets``."""
    size = range(len(targets))
    share = [F.col("domain_shares")[k] for k in size]
    sums = shared.agg(*(F.sum(F.col("tokens") * share[i] * share[j]) for i in size for j in size), F.sum("tokens")).first()
    total = sums[-1] or 0
    if not total:
        return []
    # Steps follow the gradient, scaled by how much the domains overlap.
    scale = np.linalg.pinv(np.array(sums[:-1], float).reshape(len(targets), -1) / total, rcond=1e-9)
    steps: list[np.ndarray] = []
    for _ in range(most_steps):
        reached = shared.select("tokens", "domain_shares", _rate(steps).alias("rate")).agg(*(F.sum(F.col("tokens") * F.col("rate") * x) for x in share)).first()
        off = np.array(reached, float) / total - targets
        if np.abs(off).max() < close:
            break
        steps.append(scale @ off)
    return steps


def rare_sample(docs: DataFrame, domains: list, domain_col: str, text_col: str) -> pa.Table:
    """``text`` and ``label`` of at most ``RARE_ROWS`` documents of each of the ``domains``."""
    rows = docs.select(F.col(text_col).alias("text"), F.col(domain_col).alias("label")).filter(F.col("label").isin(domains) & (F.col("text") != ""))
    by_hash = Window.partitionBy("label").orderBy(F.xxhash64("text"), "text")
    return rows.withColumn("n", F.row_number().over(by_hash)).filter(F.col("n") <= RARE_ROWS).orderBy("label", "n").select("text", "label").toArrow()


def mix_domains(docs: DataFrame, targets: dict[str, float], domain_col: str = "lang", most_rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add the rate at which to draw each document, so that domains reach their targets.

    ``targets`` gives each domain its share of all tokens; the shares are scaled to sum
    to 1, and the mixture keeps the total number of tokens. Domains that no labelled
    document has are left out, and domains without a target get 0. The classifier learns
    from at most ``most_rows`` documents whose ``domain_col`` isn't null, and from up to
    ``RARE_ROWS`` of each domain with a target that these miss.

    Returns the columns of ``docs`` with ``tokens``, ``domain_shares`` (in the order of
    the sorted domain names) and ``rate``; columns of these names are replaced. Null and
    empty texts have no tokens and don't sway the fit. Repeated rows get equal rates. An
    empty table gives an empty result.
    """
    docs = docs.drop(*RESULTS)
    sample = training_sample(docs, docs.select(id_col, domain_col), domain_col, most_rows, id_col, text_col)
    texts, labels = (sample.column(name).to_pylist() for name in ("text", "label"))
    missed = sorted(domain for domain, share in targets.items() if share > 0 and domain not in set(labels))
    if missed:
        rare = rare_sample(docs, missed, domain_col, text_col)
        texts, labels = texts + rare.column("text").to_pylist(), labels + rare.column("label").to_pylist()
    model = fit(pa.array(texts, pa.string()), labels, epochs=4)
    wanted = np.array([targets.get(domain, 0.0) for domain in model.classes], float)
    shared = stored(with_domain_shares(docs, model, text_col))
    steps = fit_rates(shared, wanted / wanted.sum()) if wanted.sum() > 0 else []
    return shared.withColumn("rate", _rate(steps))


def language_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens, domain shares and the rate that balances the languages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang", "text")
    return mix_domains(docs, LANGUAGE_TARGETS).drop("text")
