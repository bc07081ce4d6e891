"""Bounded samples of labelled documents, and the fold that stays out of them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """True for the fixed fifth of ids that no classifier learns from; a null id isn't in it."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds)) == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int, id_col: str = "doc_id", text_col: str = "text") -> pa.Table:
    """``text`` and ``label`` of at most ``most_rows`` labelled ids outside the held-out fold.

    The ids are those with the smallest hashes, so the choice doesn't depend on how
    the rows are stored. Labels of a repeated id count by their largest value. Rows
    without an id, a label or a text teach nothing.
    """
    known = (
        labels.filter(F.col(id_col).isNotNull() & F.col(label).isNotNull() & ~is_held_out(id_col))
        .groupBy(F.col(id_col).alias("id")).agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(most_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    # The ids are at most most_rows, so sending them to every task spares a shuffle of the texts.
    rows = texts.join(F.broadcast(known), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    return rows.toArrow().sort_by("id").select(["text", "label"])
