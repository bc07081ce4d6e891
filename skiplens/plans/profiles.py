"""Profiles of clean plays: tracks, positions, contexts, time, lengths, halves,
categories and the exports built from them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiplens import schema as S
from skiplens.functions.columns import weekday_name
from skiplens.operators import cleaning, sessions
from skiplens.operators.ordering import numbered_within
from skiplens.plans.common import CLEAN_PLAYS_CTE, SPLIT_CTE, VOCABULARY_CTE, clean_play_log, split_play_log
from skiplens.session import materialize, output_dir
from skiplens.sources import tables


def _rate(flag: str) -> F.Column:
    """Share of true among non-null values; null when all are null."""
    return F.avg(F.col(flag).cast("double"))


def _skip_counts() -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("n_plays"),
        F.count("skip_2").alias("n_labelled"),
        _rate("skip_2").alias("skip_rate"),
    ]


def track_skip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per played track: plays, distinct sessions, the rates of very early,
    early and late skips and of completed plays, and its share of all plays.

    The per-track table is checkpointed once; the share's denominator is then
    summed from it rather than by rescanning the log.
    """
    clean = clean_play_log(spark, data_dir).filter(F.col("track_id_clean").isNotNull())
    per_track = clean.groupBy(F.col("track_id_clean").alias("track_id")).agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.countDistinct("session_id").alias("n_sessions"),
        _rate("skip_1").alias("skip_1_rate"),
        _rate("skip_2").alias("skip_2_rate"),
        _rate("skip_3").alias("skip_3_rate"),
        _rate("not_skipped").alias("completion_rate"),
    )
    per_track = materialize(per_track)
    total = per_track.agg(F.sum("n_plays")).first()[0] or 0
    return per_track.withColumn(
        "play_share", F.try_divide(F.col("n_plays").cast("double"), F.lit(float(total)) if total else F.lit(None))
    ).select(
        "track_id",
        F.col("n_plays").cast("long"),
        F.col("n_sessions").cast("long"),
        "skip_1_rate",
        "skip_2_rate",
        "skip_3_rate",
        "completion_rate",
        F.col("play_share").cast("double"),
    )


TRACK_SKIP_PROFILE_SQL = f"""
WITH {CLEAN_PLAYS_CTE}
SELECT track_id_clean AS track_id, CAST(count(*) AS BIGINT) AS n_plays,
       CAST(count(DISTINCT session_id) AS BIGINT) AS n_sessions,
       avg(CAST(skip_1 AS DOUBLE)) AS skip_1_rate, avg(CAST(skip_2 AS DOUBLE)) AS skip_2_rate,
       avg(CAST(skip_3 AS DOUBLE)) AS skip_3_rate, avg(CAST(not_skipped AS DOUBLE)) AS completion_rate,
       count(*) / sum(count(*)) OVER () AS play_share
FROM clean WHERE track_id_clean IS NOT NULL GROUP BY track_id_clean
"""


def skip_rate_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip rate along the session, per position and half."""
    plays = clean_play_log(spark, data_dir).withColumn("is_history", sessions.is_history_expr())
    return plays.groupBy("session_position", "is_history").agg(*_skip_counts()).select(
        "session_position", "is_history", F.col("n_plays").cast("long"), F.col("n_labelled").cast("long"), "skip_rate"
    )


SKIP_RATE_BY_POSITION_SQL = f"""
WITH {CLEAN_PLAYS_CTE}
SELECT session_position, 2 * session_position <= session_length AS is_history,
       CAST(count(*) AS BIGINT) AS n_plays, CAST(count(skip_2) AS BIGINT) AS n_labelled,
       avg(CAST(skip_2 AS DOUBLE)) AS skip_rate
FROM clean GROUP BY 1, 2
"""


def skip_rate_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip rate per cleaned context type, start reason and premium status."""
    clean = clean_play_log(spark, data_dir)
    keys = ["context_type", "hist_user_behavior_reason_start", "premium"]
    return clean.groupBy(*keys).agg(*_skip_counts()).select(
        *keys, F.col("n_plays").cast("long"), F.col("n_labelled").cast("long"), "skip_rate"
    )


SKIP_RATE_BY_CONTEXT_SQL = f"""
WITH {CLEAN_PLAYS_CTE}
SELECT context_type, hist_user_behavior_reason_start, premium,
       CAST(count(*) AS BIGINT) AS n_plays, CAST(count(skip_2) AS BIGINT) AS n_labelled,
       avg(CAST(skip_2 AS DOUBLE)) AS skip_rate
FROM clean GROUP BY 1, 2, 3
"""


def hourly_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, sessions, premium plays and skip rate per date and hour of day."""
    clean = clean_play_log(spark, data_dir)
    return clean.groupBy("date", "hour_of_day").agg(
        F.count(F.lit(1)).cast("long").alias("n_plays"),
        F.countDistinct("session_id").cast("long").alias("n_sessions"),
        F.count(F.when(F.col("premium"), 1)).cast("long").alias("n_premium_plays"),
        _rate("skip_2").alias("skip_rate"),
    )


HOURLY_LISTENING_SQL = f"""
WITH {CLEAN_PLAYS_CTE}
SELECT date, hour_of_day, CAST(count(*) AS BIGINT) AS n_plays,
       CAST(count(DISTINCT session_id) AS BIGINT) AS n_sessions,
       CAST(count(*) FILTER (WHERE premium) AS BIGINT) AS n_premium_plays,
       avg(CAST(skip_2 AS DOUBLE)) AS skip_rate
FROM clean GROUP BY 1, 2
"""


def session_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared length: sessions, plays, complete sessions and the mean
    number of history plays per session."""
    clean = clean_play_log(spark, data_dir)
    per_session = clean.groupBy("session_id").agg(
        F.max("session_length").alias("session_length"),
        F.count(F.lit(1)).alias("n_plays"),
        F.sum(sessions.is_history_expr().cast("int")).alias("n_history"),
    )
    return per_session.groupBy("session_length").agg(
        F.count(F.lit(1)).cast("long").alias("n_sessions"),
        F.sum("n_plays").cast("long").alias("n_plays"),
        F.count(F.when(F.col("n_plays") == F.col("session_length"), 1)).cast("long").alias("n_complete"),
        F.avg("n_history").alias("mean_history"),
    )


SESSION_LENGTH_PROFILE_SQL = f"""
WITH {CLEAN_PLAYS_CTE},
per_session AS (
  SELECT session_id, max(session_length) AS session_length, count(*) AS n_plays,
         sum(CASE WHEN 2 * session_position <= session_length THEN 1 ELSE 0 END) AS n_history
  FROM clean GROUP BY session_id
)
SELECT session_length, CAST(count(*) AS BIGINT) AS n_sessions, CAST(sum(n_plays) AS BIGINT) AS n_plays,
       CAST(count(*) FILTER (WHERE n_plays = session_length) AS BIGINT) AS n_complete,
       avg(n_history) AS mean_history
FROM per_session GROUP BY session_length
"""


def weekday_skip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip rate per weekday name and premium status."""
    clean = clean_play_log(spark, data_dir).withColumn("weekday", weekday_name("date"))
    return clean.groupBy("weekday", "premium").agg(*_skip_counts()).select(
        "weekday", "premium", F.col("n_plays").cast("long"), F.col("n_labelled").cast("long"), "skip_rate"
    )


WEEKDAY_SKIP_RATE_SQL = f"""
WITH {CLEAN_PLAYS_CTE}
SELECT dayname(date) AS weekday, premium, CAST(count(*) AS BIGINT) AS n_plays,
       CAST(count(skip_2) AS BIGINT) AS n_labelled, avg(CAST(skip_2 AS DOUBLE)) AS skip_rate
FROM clean GROUP BY 1, 2
"""


def _category_values(clean: DataFrame) -> DataFrame:
    """One row per play and category column: ``(column_name, value, session_id)``."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in S.CATEGORY_COLUMNS])
    )
    return clean.select("session_id", stacked.alias("_c")).select("_c.column_name", "_c.value", "session_id")


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct sessions per cleaned value of each category column,
    null included."""
    values = _category_values(clean_play_log(spark, data_dir))
    return values.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).cast("long").alias("n_plays"),
        F.countDistinct("session_id").cast("long").alias("n_sessions"),
    )


_CATEGORY_UNION = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, session_id FROM clean" for c in S.CATEGORY_COLUMNS
)

CATEGORY_FREQUENCIES_SQL = f"""
WITH {CLEAN_PLAYS_CTE},
vals AS ({_CATEGORY_UNION})
SELECT column_name, value, CAST(count(*) AS BIGINT) AS n_plays,
       CAST(count(DISTINCT session_id) AS BIGINT) AS n_sessions
FROM vals GROUP BY 1, 2
"""


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary values never seen in the log ('missing') and log values outside
    the vocabulary ('unknown'), per category column."""
    vocab = cleaning.vocabulary_table(tables.read_vocab_entries(spark, data_dir)).select(
        "vocabulary", "value", F.lit(True).alias("in_vocab")
    )
    seen = (
        _category_values(clean_play_log(spark, data_dir))
        .filter(F.col("value").isNotNull())
        .groupBy(F.col("column_name").alias("vocabulary"), "value")
        .agg(F.count(F.lit(1)).alias("n_plays"))
    )
    joined = vocab.join(seen, ["vocabulary", "value"], "full")
    status = F.when(F.col("n_plays").isNull(), F.lit("missing")).otherwise(F.lit("unknown"))
    return joined.filter(F.col("in_vocab").isNull() | F.col("n_plays").isNull()).select(
        "vocabulary", "value", status.alias("status"), F.coalesce(F.col("n_plays"), F.lit(0)).cast("long").alias("n_plays")
    )


VOCABULARY_DRIFT_SQL = f"""
WITH {CLEAN_PLAYS_CTE}, {VOCABULARY_CTE.strip()},
vals AS ({_CATEGORY_UNION}),
seen AS (SELECT column_name AS vocabulary, value, count(*) AS n_plays FROM vals WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(v.vocabulary, s.vocabulary) AS vocabulary, coalesce(v.value, s.value) AS value,
       CASE WHEN s.n_plays IS NULL THEN 'missing' ELSE 'unknown' END AS status,
       CAST(coalesce(s.n_plays, 0) AS BIGINT) AS n_plays
FROM vocab v FULL OUTER JOIN seen s ON v.vocabulary = s.vocabulary AND v.value = s.value
WHERE v.value IS NULL OR s.n_plays IS NULL
"""


def history_target_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean play marked history or target with its half's size and its lag
    or horizon slot."""
    return split_play_log(spark, data_dir).select("session_id", "session_position", "is_history", "half_size", "slot")


HISTORY_TARGET_SPLIT_SQL = f"""
WITH {SPLIT_CTE}
SELECT session_id, session_position, is_history, half_size, slot FROM split
"""


def session_skip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean play with the mean skip label of its session's history."""
    split = split_play_log(spark, data_dir)
    rate = F.avg(F.when(F.col("is_history"), F.col("skip_2").cast("double")))
    return sessions.with_session_totals(split, {"history_skip_rate": rate}).select(
        "session_id", "session_position", "history_skip_rate"
    )


SESSION_SKIP_RATE_SQL = f"""
WITH {CLEAN_PLAYS_CTE}
SELECT session_id, session_position,
       avg(CASE WHEN 2 * session_position <= session_length THEN CAST(skip_2 AS DOUBLE) END)
         OVER (PARTITION BY session_id) AS history_skip_rate
FROM clean
"""


def holdout_split(spark: SparkSession, data_dir: str, holdout=None) -> DataFrame:
    """Each clean session's role: 'validation' when its shard is held out (by
    default the highest shard), else 'training'."""
    clean = clean_play_log(spark, data_dir)
    shards = sessions.resolve_holdout(tables.read_play_log(spark, data_dir), holdout)
    return sessions.session_roles(clean, shards)


HOLDOUT_SPLIT_SQL = f"""
WITH {CLEAN_PLAYS_CTE}
SELECT session_id, max(shard) AS shard,
       CASE WHEN max(shard) = (SELECT max(shard) FROM play_log) THEN 'validation' ELSE 'training' END AS role,
       CAST(count(*) AS INT) AS n_plays
FROM clean GROUP BY session_id
"""


def ordered_session_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean plays numbered in (session_id, session_position) order within each
    shard; with an output folder, written as one ordered file per shard."""
    clean = clean_play_log(spark, data_dir).select(
        "shard", "session_id", "session_position", "track_id_clean", "skip_2"
    )
    numbered = numbered_within(clean, "shard", ["session_id", "session_position"]).select(
        "shard", "seq", "session_id", "session_position", "track_id_clean", "skip_2"
    )
    target = output_dir(spark, output)
    if target is not None:
        path = os.path.join(target, "ordered_sessions")
        ordered = numbered.repartition("shard").sortWithinPartitions("shard", "seq")
        ordered.write.mode("overwrite").partitionBy("shard").parquet(path)
    return numbered


ORDERED_SESSION_EXPORT_SQL = f"""
WITH {CLEAN_PLAYS_CTE}
SELECT shard, CAST(row_number() OVER (PARTITION BY shard ORDER BY session_id, session_position) AS BIGINT) AS seq,
       session_id, session_position, track_id_clean, skip_2
FROM clean
"""


def _answer_digits(items: F.Column) -> F.Column:
    """Join the 0/1 labels of position-sorted ``(p, l)`` items; null if any is null."""
    digits = F.array_join(F.transform(items, lambda x: x["l"].cast("string")), "")
    return F.when(F.exists(items, lambda x: x["l"].isNull()), F.lit(None).cast("string")).otherwise(digits)


def true_answer_strings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The ground-truth answer of every session with history: its target labels
    as 0/1 digits in position order, null when a label is missing."""
    split = split_play_log(spark, data_dir).filter(F.col("has_history"))
    item = F.struct(F.col("session_position").alias("p"), F.col("skip_2").cast("int").alias("l"))
    per_session = split.groupBy("session_id").agg(
        F.max("shard").alias("shard"),
        F.array_sort(F.collect_list(F.when(~F.col("is_history"), item))).alias("items"),
    )
    result = per_session.select(
        "session_id",
        F.col("shard").cast("int"),
        F.size("items").cast("int").alias("n_targets"),
        _answer_digits(F.col("items")).alias("answer"),
    )
    target = output_dir(spark, output)
    if target is not None:
        tables.write_answers(result, os.path.join(target, "true_answers"), ["shard"])
    return result


TRUE_ANSWER_STRINGS_SQL = f"""
WITH {SPLIT_CTE}
SELECT session_id, CAST(max(shard) AS INT) AS shard,
       CAST(count(*) FILTER (WHERE NOT is_history) AS INT) AS n_targets,
       CASE WHEN bool_or(NOT is_history AND skip_2 IS NULL) THEN NULL
            ELSE coalesce(string_agg(CAST(CAST(skip_2 AS INT) AS VARCHAR), '' ORDER BY session_position)
                            FILTER (WHERE NOT is_history), '') END AS answer
FROM split WHERE has_history GROUP BY session_id
"""
