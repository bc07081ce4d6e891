"""Ingest rules: clean plays, the merged catalogue, frozen vocabularies, distinct
targets and cleaned model scores.

Plays are brought together by session once and judged in sorted order. The other
rules dedup with an aggregation first: Spark combines exact copies on the map side
before the shuffle, so even a row repeated millions of times moves only once per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skiplens import schema as S
from skiplens.functions.columns import clean_category, nan_to_null

REASON_CONFLICT = "conflicting rows for a position"
REASON_BOUNDS = "position or length out of range"


# Plays that one task sorts: a few hundred megabytes, which it can hold in memory.
PLAYS_PER_TASK = 500_000


def row_hash(columns: list[str]) -> F.Column:
    """A 64-bit hash of a row. Spark's hash passes over nulls, so their places are hashed too."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def sort_tasks(table: DataFrame) -> int | None:
    """The number of tasks that can sort the plays of ``table`` in memory, or None if a
    shuffle has as many by default. Counting a stored table reads no column of it."""
    tasks = math.ceil(table.count() / PLAYS_PER_TASK)
    return tasks if tasks > int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def clean_category_columns(plays: DataFrame) -> DataFrame:
    """Trim, lower-case and null-if-empty the three category columns in place."""
    return plays.select(
        *[clean_category(c).alias(c) if c in S.CATEGORY_COLUMNS else F.col(c) for c in plays.columns]
    )


def out_of_range() -> F.Column:
    return (
        (F.col("session_position") < 1)
        | (F.col("session_position") > F.col("session_length"))
        | (F.col("session_length") < 1)
    )


def _reason(conflict: F.Column, out_of_range: F.Column) -> F.Column:
    reason = F.concat_ws("; ", F.when(conflict, F.lit(REASON_CONFLICT)), F.when(out_of_range, F.lit(REASON_BOUNDS)))
    return F.when(reason != "", reason)


def session_validity(rows: DataFrame) -> DataFrame:
    """``(session_id, reason)`` for every session of distinct, cleaned rows.

    ``reason`` is null for a valid session. A session is invalid when one of its
    positions holds two different rows, or a row has a position below 1 or above
    the length, or the length is below 1. Both levels are aggregations with
    map-side combining, so a very large session cannot overload one task.
    """
    per_key = rows.groupBy(*S.PLAY_KEY).agg(
        (F.count(F.lit(1)) > 1).alias("conflict"), F.max(out_of_range()).alias("out_of_range")
    )
    per_session = per_key.groupBy("session_id").agg(
        F.max("conflict").alias("conflict"), F.max("out_of_range").alias("out_of_range")
    )
    return per_session.select("session_id", _reason(F.col("conflict"), F.col("out_of_range")).alias("reason"))


def flag_invalid_sessions(plays: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct plays with categories cleaned, each carrying its session's ``reason``
    (null when valid). Categories are cleaned before rows are compared, so case
    and white space never make two rows differ.

    Rows move once, to their session's task, and are sorted there by position and a
    64-bit hash of the whole row: equal rows then follow each other, and so do different
    rows of one position. Only rows of the same position are told apart by their hash, so
    a job moves no column that it doesn't use. Steps that go on by session find the rows in
    place. The sort spills to disk, so a very long session takes time but no more memory.
    ``tasks`` sets how many tasks share the sessions (see :func:`sort_tasks`).
    """
    rows = clean_category_columns(plays).filter(F.col("session_id").isNotNull())
    rows = rows.withColumn("_row", row_hash(rows.columns))
    if tasks:
        rows = rows.repartition(tasks, "session_id")
    session = Window.partitionBy("session_id")
    key = F.struct("session_position", "_row")
    before = F.lag(key).over(session.orderBy("session_position", "_row"))
    distinct = rows.withColumn("_before", before).filter(~F.col("_before").eqNullSafe(key))
    conflict = F.col("_before.session_position").eqNullSafe(F.col("session_position")) & F.col("_before").isNotNull()
    reason = _reason(F.max(conflict).over(session), F.max(out_of_range()).over(session))
    return distinct.withColumn("reason", reason).select(*plays.columns, "reason")


def clean_plays(plays: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per distinct (session_id, session_position) of every valid session."""
    return flag_invalid_sessions(plays, tasks).filter(F.col("reason").isNull()).drop("reason")


def quarantined_plays(plays: DataFrame) -> DataFrame:
    """Distinct rows of invalid sessions with the reason they were set aside."""
    return flag_invalid_sessions(plays).filter(F.col("reason").isNotNull())


# --- catalogue ----------------------------------------------------------------------


def decode_unknown_codes(catalog: DataFrame) -> DataFrame:
    """Codes that mean unknown become null; ``mode`` is trimmed and lower-cased.

    Unknown codes: release_year 0, tempo 0, time_signature 0 or 1, key -1.
    """
    null_int = F.lit(None).cast("int")
    fixes = {
        "release_year": F.when(F.col("release_year") == 0, null_int).otherwise(F.col("release_year")),
        "tempo": F.when(F.col("tempo") == 0, F.lit(None).cast("double")).otherwise(F.col("tempo")),
        "time_signature": F.when(F.col("time_signature").isin(0, 1), null_int).otherwise(F.col("time_signature")),
        "key": F.when(F.col("key") == -1, null_int).otherwise(F.col("key")),
        "mode": F.lower(F.btrim(F.col("mode"), F.lit(" \t"))),
    }
    return catalog.select(*[fixes.get(c, F.col(c)).alias(c) for c in catalog.columns])


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """One row per track: per column, the greatest non-null value among its rows.

    Exact repeats cannot change a maximum, and the maximum does not depend on
    row order, so overlapping catalogue files merge deterministically.
    """
    fixed = decode_unknown_codes(catalog)
    features = [c for c in fixed.columns if c != "track_id"]
    return fixed.groupBy("track_id").agg(*[F.max(c).alias(c) for c in features])


# --- vocabularies -------------------------------------------------------------------


def vocabulary_table(entries: DataFrame) -> DataFrame:
    """``(vocabulary, value, rank)``: values cleaned, empties dropped, a repeated
    value kept at its first line, ranks 1..n by first line."""
    cleaned = entries.select("vocabulary", "line_no", clean_category("value").alias("value")).filter(
        F.col("value").isNotNull()
    )
    first = cleaned.groupBy("vocabulary", "value").agg(F.min("line_no").alias("first_line"))
    order = Window.partitionBy("vocabulary").orderBy("first_line", "value")
    return first.select("vocabulary", "value", F.row_number().over(order).cast("int").alias("rank"))


def frozen_vocabularies(entries: DataFrame) -> dict[str, list[str]]:
    """Vocabularies as ordered Python lists, for building encoder columns.

    An encoder has a column for each value, so the lists are as short as a table is wide.
    """
    rows = vocabulary_table(entries).collect()
    frozen: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["vocabulary"], r["rank"])):
        frozen.setdefault(row["vocabulary"], []).append(row["value"])
    for name in S.CATEGORY_COLUMNS:
        frozen.setdefault(name, [])
    return frozen


# --- unlabelled targets and model scores --------------------------------------------


def distinct_targets(targets: DataFrame) -> DataFrame:
    """One row per target key; of two different rows the greater track wins
    (a null track is smallest), and the largest length and shard are kept."""
    return targets.groupBy(*S.PLAY_KEY).agg(
        F.max("track_id_clean").alias("track_id_clean"),
        F.max("session_length").alias("session_length"),
        F.max("shard").alias("shard"),
    )


def clean_scores(scores: DataFrame) -> DataFrame:
    """One ``score`` per (session_id, session_position, model).

    Exact repeats count once; NaN counts as null; a key holding two different
    rows gets a null score. ``n_values`` tells how many distinct rows the key had.
    """
    distinct = scores.select("session_id", "session_position", "model", "prediction").dropDuplicates()
    return distinct.groupBy("session_id", "session_position", "model").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.when(F.count(F.lit(1)) == 1, F.max(nan_to_null("prediction"))).alias("score"),
    )


def aligned_scores(scores: DataFrame, models: list[str] = S.BLEND_MODELS) -> DataFrame:
    """Cleaned scores side by side: one row per scored key, one column per model."""
    cleaned = clean_scores(scores)
    return cleaned.groupBy(*S.PLAY_KEY).agg(
        *[F.max(F.when(F.col("model") == m, F.col("score"))).alias(m) for m in models]
    )
