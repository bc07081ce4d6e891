"""Cheap summaries over the whole log: distinct-session reach per track, score
deciles per model and the most played tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiplens import schema as S
from skiplens.functions.columns import nan_to_null, tree_probability
from skiplens.plans.common import clean_play_log
from skiplens.session import materialize
from skiplens.sources import tables

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_track_reach(spark: SparkSession, data_dir: str, lg_buckets: int = 14) -> DataFrame:
    """Per played track, its exact play count and a HyperLogLog estimate of
    its distinct sessions from 2 ** ``lg_buckets`` buckets (standard error 0.8 %).

    The sketches merge map-side, so a hot track costs one small sketch per task
    instead of a shuffle of its (track, session) pairs. A rare track's sketch is a
    short list of hashes.
    """
    clean = clean_play_log(spark, data_dir).filter(F.col("track_id_clean").isNotNull())
    return clean.groupBy(F.col("track_id_clean").alias("track_id")).agg(
        F.count(F.lit(1)).cast("long").alias("n_plays"),
        F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_buckets)).cast("long").alias("approx_sessions"),
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per model, approximate deciles of its skip probabilities (tree sums over
    five) with the exact number of values used; null and NaN are left out.

    ``percentile_approx`` keeps a bounded quantile summary per model whose rank
    error is at most 1/``accuracy`` of the count.
    """
    scores = tables.read_model_scores(spark, data_dir).dropDuplicates()
    prob = nan_to_null(tree_probability("model", "prediction"))
    values = scores.select("model", prob.alias("p")).filter(F.col("p").isNotNull())
    per_model = values.groupBy("model").agg(
        F.percentile_approx("p", DECILES, accuracy).alias("qs"), F.count(F.lit(1)).cast("long").alias("n")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in DECILES]).alias("q"), F.col("qs").alias("value"))
    return per_model.select("model", "n", F.explode(pairs).alias("_z")).select(
        "model", F.col("_z.q").cast("double").alias("q"), F.col("_z.value").cast("double").alias("value"), "n"
    )


def approx_top_tracks(spark: SparkSession, data_dir: str, k: int = 100, min_share: float = 0.009) -> DataFrame:
    """Up to ``k`` most played tracks of the raw log with their play counts.

    Counts are exact (a partial aggregation per task, so a hot track never
    funnels its rows through one task); the per-track table is checkpointed,
    its total taken, and tracks holding at least ``min_share`` of all plays are
    ranked by count, ties by track id.
    """
    raw = tables.read_play_log(spark, data_dir).filter(F.col("track_id_clean").isNotNull())
    counts = raw.groupBy(F.col("track_id_clean").alias("track_id")).agg(F.count(F.lit(1)).alias("est_plays"))
    counts = materialize(counts)
    total = counts.agg(F.sum("est_plays")).first()[0] or 0
    heavy = counts.filter(F.col("est_plays") >= F.lit(min_share * total)).orderBy(
        F.desc("est_plays"), "track_id"
    ).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("est_plays"), "track_id"))
    return heavy.select(rank.cast("int").alias("rank"), "track_id", F.col("est_plays").cast("long"))


def exact_track_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct sessions per track, to check :func:`approx_track_reach`."""
    clean = clean_play_log(spark, data_dir).filter(F.col("track_id_clean").isNotNull())
    return clean.groupBy(F.col("track_id_clean").alias("track_id")).agg(
        F.countDistinct("session_id").cast("long").alias("n_sessions")
    )


__all__ = ["approx_track_reach", "approx_score_quantiles", "approx_top_tracks", "exact_track_reach", "S"]
