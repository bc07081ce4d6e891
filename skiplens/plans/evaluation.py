"""The track-prior baseline: fitting the prior, scoring targets with it, and the
challenge metric, per session and overall."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiplens import schema as S
from skiplens.functions.columns import is_correct, threshold
from skiplens.operators import cleaning, evaluation, sessions
from skiplens.plans.common import CLEAN_PLAYS_CTE, SPLIT_CTE, clean_play_log, split_play_log
from skiplens.session import materialize, output_dir
from skiplens.sources import tables


def kept_targets(split: DataFrame, horizon: int = S.HORIZON) -> DataFrame:
    """Targets at horizons 1..``horizon`` of sessions that have history."""
    return split.filter(~F.col("is_history") & F.col("has_history") & sessions.kept_slot(horizon))


def with_prior(df: DataFrame, prior: DataFrame) -> DataFrame:
    """Attach ``percent_total`` by exact track id; unknown tracks get null.

    The prior is one row per track. Adaptive execution broadcasts it only when
    its measured size is below the broadcast threshold; otherwise the join is a
    sort-merge join whose skewed partitions (a hot track's plays) are split.
    """
    p = prior.select(F.col("track_id").alias("_prior_track"), "percent_total")
    return df.join(p, df.track_id_clean == p._prior_track, "left").drop("_prior_track")


def prior_scored_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept targets with the prior rule's decision and ``correct`` (null when the
    target lacks a label or a prior)."""
    targets = with_prior(kept_targets(split_play_log(spark, data_dir)), tables.read_track_prior(spark, data_dir))
    judged = F.col("skip_2").isNotNull() & F.col("percent_total").isNotNull()
    return targets.withColumn("decision", threshold("percent_total")).withColumn(
        "correct", F.when(judged, is_correct("skip_2", "decision"))
    )


def evaluate_prior_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean average accuracy and first-target accuracy of the prior rule
    (skip when the track's prior is at least 0.5), over sessions whose targets
    all have a label and a prior; the others are counted as left out."""
    per_session = evaluation.session_accuracy(prior_scored_targets(spark, data_dir))
    return evaluation.accuracy_summary(per_session)


# Accuracy of each session from judged ``targets``.
_PER_SESSION_SQL = """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY slot) AS i,
         sum(correct) OVER (PARTITION BY session_id ORDER BY slot ROWS UNBOUNDED PRECEDING) AS running
  FROM targets
), per_session AS (
  SELECT session_id, CAST(count(*) AS INT) AS n_targets, CAST(sum(correct) AS INT) AS n_correct,
         coalesce(bool_or(slot = 1 AND correct = 1), false) AS first_correct,
         sum(correct * running / i) / count(*) AS average_accuracy,
         list(CAST(correct * running / i AS DOUBLE) ORDER BY slot) AS precision,
         bool_and(correct IS NOT NULL) AS complete
  FROM ranked GROUP BY session_id
)"""

_PRIOR_TARGETS_CTE = (
    SPLIT_CTE
    + """, targets AS (
  SELECT s.session_id, s.slot, s.skip_2, p.percent_total,
         CASE WHEN s.skip_2 IS NOT NULL AND p.percent_total IS NOT NULL
              THEN CAST(CAST(s.skip_2 AS INT) = CAST(p.percent_total >= 0.5 AS INT) AS INT) END AS correct
  FROM split s LEFT JOIN track_prior p ON s.track_id_clean = p.track_id
  WHERE NOT s.is_history AND s.has_history AND s.slot BETWEEN 1 AND 10
)"""
    + _PER_SESSION_SQL
)

EVALUATE_PRIOR_BASELINE_SQL = f"""
WITH {_PRIOR_TARGETS_CTE}
SELECT avg(average_accuracy) FILTER (WHERE complete) AS mean_average_accuracy,
       avg(CAST(first_correct AS DOUBLE)) FILTER (WHERE complete) AS first_prediction_accuracy,
       count(*) FILTER (WHERE complete) AS n_sessions,
       count(*) FILTER (WHERE NOT complete) AS n_left_out
FROM per_session
"""


def session_average_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept session under the prior rule: targets, correct targets, whether
    horizon 1 is right, average accuracy and the running precision terms."""
    per_session = evaluation.session_accuracy(prior_scored_targets(spark, data_dir))
    return per_session.filter(F.col("complete")).select(
        "session_id", "n_targets", "n_correct", "first_correct", "average_accuracy", "precision"
    )


SESSION_AVERAGE_ACCURACY_SQL = f"""
WITH {_PRIOR_TARGETS_CTE}
SELECT session_id, n_targets, n_correct, first_correct, average_accuracy, precision
FROM per_session WHERE complete
"""


def prior_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy and element accuracy of the prior as a skip probability,
    over labelled targets (masked) and over all ten horizons of every session
    with history, padding counted as not skipped (unmasked)."""
    columns = ["session_id", "session_position", "track_id_clean", "skip_2", "is_history", "has_history", "slot"]
    split = materialize(split_play_log(spark, data_dir).select(*columns))
    prior = tables.read_track_prior(spark, data_dir)
    targets = with_prior(kept_targets(split), prior).select(
        "session_id", F.col("percent_total").alias("p"), F.col("skip_2").cast("int").alias("label")
    )
    # Sessions with history but no kept target still count ten padded slots.
    anchors = split.filter(F.col("is_history")).select(
        "session_id", F.lit(None).cast("double").alias("p"), F.lit(None).cast("int").alias("label")
    )
    return evaluation.binary_metrics(targets.unionByName(anchors))


PRIOR_BINARY_METRICS_SQL = (
    "WITH "
    + SPLIT_CTE.lstrip()
    + """, t AS (
  SELECT s.session_id, least(greatest(p.percent_total, 1e-7), 1 - 1e-7) AS p, CAST(s.skip_2 AS INT) AS y
  FROM split s JOIN track_prior p ON s.track_id_clean = p.track_id
  WHERE NOT s.is_history AND s.has_history AND s.slot BETWEEN 1 AND 10
    AND s.skip_2 IS NOT NULL AND p.percent_total IS NOT NULL
), agg AS (
  SELECT count(*) AS n, sum(-(y * ln(p) + (1 - y) * ln(1 - p))) AS loss,
         sum(CASE WHEN CAST(p >= 0.5 AS INT) = y THEN 1.0 ELSE 0.0 END) AS acc,
         (SELECT count(DISTINCT session_id) FROM split WHERE has_history) AS sessions
  FROM t
)
SELECT loss / n AS masked_log_loss, acc / n AS masked_accuracy,
       (loss + (sessions * 10 - n) * -ln(1 - 1e-7)) / (sessions * 10) AS unmasked_log_loss,
       (acc + (sessions * 10 - n)) / (sessions * 10) AS unmasked_accuracy,
       CAST(n AS BIGINT) AS n_targets
FROM agg
"""
)


def _training_plays(spark: SparkSession, data_dir: str, holdout) -> DataFrame:
    holdout_shards = sessions.resolve_holdout(tables.read_play_log(spark, data_dir), holdout)
    clean = clean_play_log(spark, data_dir)
    return clean.filter(~F.col("shard").isin(holdout_shards) & F.col("track_id_clean").isNotNull())


def item_prior(plays: DataFrame) -> DataFrame:
    """Per track: labelled plays, skips and their ratio ``percent_total``."""
    per_track = plays.groupBy(F.col("track_id_clean").alias("track_id")).agg(
        F.count("skip_2").cast("long").alias("n_plays"),
        F.count(F.when(F.col("skip_2"), 1)).cast("long").alias("n_skips"),
    )
    return per_track.filter(F.col("n_plays") > 0).withColumn(
        "percent_total", F.col("n_skips") / F.col("n_plays")
    )


def fit_item_prior(spark: SparkSession, data_dir: str, holdout=None, output: str | None = None) -> DataFrame:
    """Each track's skip rate over labelled clean plays of the training shards
    (every shard but the holdout, by default the highest). With an output
    folder it is also written in the shape of the track prior table."""
    prior = item_prior(_training_plays(spark, data_dir, holdout))
    target = output_dir(spark, output)
    if target is not None:
        prior.select("track_id", "percent_total").write.mode("overwrite").parquet(
            os.path.join(target, "track_prior.parquet")
        )
    return prior


FIT_ITEM_PRIOR_SQL = f"""
WITH {CLEAN_PLAYS_CTE}
SELECT track_id_clean AS track_id, CAST(count(skip_2) AS BIGINT) AS n_plays,
       CAST(count(*) FILTER (WHERE skip_2) AS BIGINT) AS n_skips,
       count(*) FILTER (WHERE skip_2) / count(skip_2) AS percent_total
FROM clean
WHERE shard <> (SELECT max(shard) FROM play_log) AND track_id_clean IS NOT NULL
GROUP BY track_id_clean HAVING count(skip_2) > 0
"""


def item_prior_shard_out(plays: DataFrame) -> DataFrame:
    """Per track and shard, the track's counts over all *other* shards.

    Counts are first reduced to one row per (track, shard), so the window over a
    track spans at most one row per shard, however hot the track is.
    """
    per_shard = plays.groupBy(F.col("track_id_clean").alias("track_id"), "shard").agg(
        F.count("skip_2").alias("_n"), F.count(F.when(F.col("skip_2"), 1)).alias("_s")
    )
    track = Window.partitionBy("track_id")
    n = (F.sum("_n").over(track) - F.col("_n")).cast("long")
    s = (F.sum("_s").over(track) - F.col("_s")).cast("long")
    out = per_shard.select("track_id", F.col("shard").cast("int"), n.alias("n_plays"), s.alias("n_skips"))
    return out.withColumn(
        "percent_total", F.when(F.col("n_plays") > 0, F.col("n_skips") / F.col("n_plays"))
    )


def fit_item_prior_shard_out(spark: SparkSession, data_dir: str, holdout=None) -> DataFrame:
    """For each track and training shard where it is played, the skip rate from
    all other training shards, so a training row never sees its own labels."""
    return item_prior_shard_out(_training_plays(spark, data_dir, holdout))


FIT_ITEM_PRIOR_SHARD_OUT_SQL = f"""
WITH {CLEAN_PLAYS_CTE},
per_shard AS (
  SELECT track_id_clean AS track_id, shard, count(skip_2) AS n, count(*) FILTER (WHERE skip_2) AS s
  FROM clean WHERE shard <> (SELECT max(shard) FROM play_log) AND track_id_clean IS NOT NULL
  GROUP BY 1, 2
), o AS (
  SELECT track_id, shard, sum(n) OVER (PARTITION BY track_id) - n AS n_plays,
         sum(s) OVER (PARTITION BY track_id) - s AS n_skips
  FROM per_shard
)
SELECT track_id, CAST(shard AS INT) AS shard, CAST(n_plays AS BIGINT) AS n_plays, CAST(n_skips AS BIGINT) AS n_skips,
       CASE WHEN n_plays > 0 THEN n_skips / n_plays END AS percent_total
FROM o
"""


def bag_shard_sample(
    spark: SparkSession, data_dir: str, bags: int = 5, shards_per_bag: int = 4, seed: int = 2019, holdout=None
) -> DataFrame:
    """Training shards per bag: ``shards_per_bag`` distinct non-holdout shards,
    chosen by a hash of (seed, bag, shard), with each shard's session count."""
    raw = tables.read_play_log(spark, data_dir)
    holdout_shards = sessions.resolve_holdout(raw, holdout)
    per_shard = raw.groupBy("shard").agg(F.countDistinct("session_id").cast("long").alias("n_sessions"))
    chosen = sessions.sample_bag_shards(per_shard, bags, shards_per_bag, seed, holdout_shards)
    return chosen.select(F.col("bag").cast("int"), F.col("shard").cast("int"), "n_sessions")


def targets_with_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct unlabelled target with its track's prior skip rate, null
    for unknown tracks."""
    targets = cleaning.distinct_targets(tables.read_scoring_targets(spark, data_dir))
    joined = with_prior(targets, tables.read_track_prior(spark, data_dir))
    return joined.select("session_id", "session_position", "track_id_clean", "percent_total")


TARGETS_WITH_PRIOR_SQL = """
WITH t AS (
  SELECT session_id, session_position, max(track_id_clean) AS track_id_clean
  FROM scoring_targets GROUP BY 1, 2
)
SELECT t.session_id, t.session_position, t.track_id_clean, p.percent_total
FROM t LEFT JOIN track_prior p ON t.track_id_clean = p.track_id
"""


def earlier_rates(labelled: DataFrame, wanted: DataFrame) -> DataFrame:
    """Skip rates of tracks from the shards below each wanted one.

    ``labelled`` holds plays with ``track``, ``shard`` and 0/1 ``skipped``, ``wanted`` pairs of
    ``track`` and ``shard``. Adds ``rate``, or null for a track without an earlier play, and
    ``usual``, the rate of all earlier plays. Running totals go over a track's shards, of which
    there are few, never over its plays.
    """
    per_shard = labelled.groupBy("track", "shard").agg(F.sum("skipped").alias("k"), F.count("*").alias("n"))
    asked = wanted.select("track", "shard").distinct().withColumn("asked", F.lit(True))
    before = lambda *by: Window.partitionBy(*by).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    tracks = per_shard.join(asked, ["track", "shard"], "full").withColumn(
        "rate", F.try_divide(F.sum("k").over(before("track")), F.sum("n").over(before("track")))
    )
    totals = per_shard.groupBy("shard").agg(F.sum("k").alias("k"), F.sum("n").alias("n"))
    shards = totals.join(asked.select("shard").distinct(), "shard", "full").withColumn(
        "usual", F.try_divide(F.sum("k").over(before()), F.sum("n").over(before()))
    )
    return tracks.filter("asked").select("track", "shard", "rate").join(shards.select("shard", "usual"), "shard")


def backtest_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log shard by shard: how well do skip rates from earlier shards alone predict?

    Each shard's sessions, a session counting in its lowest shard, are judged as in
    :func:`evaluate_prior_baseline`, with a track's skip rate over all earlier shards as its
    prior. A track without earlier plays, or without an id, takes the rate of all earlier
    plays. One row per shard with a judged session; the first shard has nothing to go by.
    """
    split = split_play_log(spark, data_dir)
    # Targets without an id ask for a track that no labelled play has; such plays count for the usual rate only.
    known = F.concat(F.lit("="), "track_id_clean")
    track = F.coalesce(known, F.lit("none"))
    homes = sessions.with_session_totals(split, {"home": F.min("shard")})
    targets = kept_targets(homes).select("session_id", "slot", "skip_2", track.alias("track"), F.col("home").alias("shard"))
    labelled = split.filter("skip_2 is not null").select(known.alias("track"), "shard", F.col("skip_2").cast("int").alias("skipped"))
    scored = targets.join(earlier_rates(labelled, targets), ["track", "shard"])
    prior = F.coalesce("rate", "usual")
    judged = F.col("skip_2").isNotNull() & prior.isNotNull()
    scored = scored.withColumn("correct", F.when(judged, is_correct("skip_2", threshold(prior))))
    also = {"shard": F.max("shard"), "n_new": F.count(F.when(F.col("rate").isNull(), 1))}
    kept = evaluation.session_accuracy(scored, also).filter("complete")
    return kept.groupBy("shard").agg(
        F.count("*").alias("n_sessions"), F.sum("n_targets").alias("n_targets"), F.sum("n_new").alias("n_new_track_targets"),
        F.avg("average_accuracy").alias("mean_average_accuracy"), F.avg(F.col("first_correct").cast("double")).alias("first_prediction_accuracy"),
    )


BACKTEST_PRIOR_SQL = (
    f"""
WITH {SPLIT_CTE}, home AS (
  SELECT session_id, min(shard) AS home FROM split GROUP BY session_id
), labelled AS (
  SELECT track_id_clean, shard, sum(CAST(skip_2 AS INT)) AS k, count(*) AS n
  FROM split WHERE skip_2 IS NOT NULL GROUP BY track_id_clean, shard
), usual AS (
  SELECT h.home, sum(l.k) / sum(l.n) AS usual
  FROM (SELECT DISTINCT home FROM home) h JOIN labelled l ON l.shard < h.home GROUP BY h.home
), wanted AS (
  SELECT s.session_id, s.slot, s.skip_2, s.track_id_clean, h.home
  FROM split s JOIN home h USING (session_id)
  WHERE NOT s.is_history AND s.has_history AND s.slot BETWEEN 1 AND 10
), rates AS (
  SELECT w.track_id_clean, w.home, sum(l.k) / sum(l.n) AS rate
  FROM (SELECT DISTINCT track_id_clean, home FROM wanted) w
  JOIN labelled l ON l.track_id_clean = w.track_id_clean AND l.shard < w.home
  GROUP BY w.track_id_clean, w.home
), targets AS (
  SELECT w.session_id, w.slot, w.home, r.rate,
         CASE WHEN w.skip_2 IS NOT NULL AND u.usual IS NOT NULL
              THEN CAST(CAST(w.skip_2 AS INT) = CAST(coalesce(r.rate, u.usual) >= 0.5 AS INT) AS INT) END AS correct
  FROM wanted w LEFT JOIN rates r ON r.track_id_clean = w.track_id_clean AND r.home = w.home
  LEFT JOIN usual u ON u.home = w.home
)"""
    + _PER_SESSION_SQL
    + """
SELECT t.home AS shard, count(*) AS n_sessions, CAST(sum(n_targets) AS BIGINT) AS n_targets,
       CAST(sum(n_new) AS BIGINT) AS n_new_track_targets, avg(average_accuracy) AS mean_average_accuracy,
       avg(CAST(first_correct AS DOUBLE)) AS first_prediction_accuracy
FROM per_session JOIN (
  SELECT session_id, home, count(*) FILTER (rate IS NULL) AS n_new FROM targets GROUP BY session_id, home
) t USING (session_id)
WHERE complete GROUP BY t.home
"""
)
