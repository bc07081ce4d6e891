"""Grade files of submitted answers against files of true ones, line by line."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiplens.functions.columns import nan_to_null, threshold
from skiplens.operators.ordering import numbered_within
from skiplens.plans.common import SPLIT_CTE, split_play_log
from skiplens.plans.evaluation import with_prior
from skiplens.session import job_dir, materialize
from skiplens.sources import tables


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``shard``, ``line`` and ``value`` of every line below ``path``, one file a shard.

    A large file is read in pieces: the place of the piece, then the order in it, give the line.
    """
    lines = spark.read.text(path).select(
        "shard", "value", F.col("_metadata.file_block_start").alias("_piece"), F.monotonically_increasing_id().alias("_place")
    )
    return numbered_within(lines, "shard", ["_piece", "_place"], "line").select("shard", "line", "value")


def grade_files(spark: SparkSession, truth_path: str, answer_path: str) -> DataFrame:
    """Per shard: ``n_sessions``, both accuracies, and ``n_unpaired`` lines.

    A line is unpaired when the other file lacks it or holds another number of digits;
    the accuracies of a shard with such lines are null.
    """
    truth = _numbered_lines(spark, truth_path).withColumnRenamed("value", "truth")
    pairs = truth.join(_numbered_lines(spark, answer_path), ["shard", "line"], "full")
    paired = F.coalesce(F.length("truth") == F.length("value"), F.lit(False))
    correct = F.zip_with(F.split("truth", ""), F.split("value", ""), lambda a, b: (a == b).cast("int"))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("hits"), F.lit(0).alias("n"))
    accuracy = F.aggregate(
        "correct", start,
        lambda s, c: F.struct(
            (s["sum"] + c * (s["hits"] + c) / (s["n"] + 1)).alias("sum"), (s["hits"] + c).alias("hits"), (s["n"] + 1).alias("n")
        ),
        lambda s: s["sum"] / s["n"],
    )
    lines = pairs.select("shard", paired.alias("paired"), F.when(paired, correct).alias("correct"))
    graded = lines.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.avg(accuracy).alias("mean"), F.avg(F.col("correct")[0]).alias("first"),
        F.count(F.when(~F.col("paired"), 1)).alias("n_unpaired"),
    )
    whole = F.col("n_unpaired") == 0
    return graded.select(
        F.col("shard").cast("int"), "n_sessions", F.when(whole, F.col("mean")).alias("mean_average_accuracy"),
        F.when(whole, F.col("first")).alias("first_prediction_accuracy"), "n_unpaired",
    )


def grade_answer_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Grade the track prior's answers against the true ones, from files alone.

    Both are written as one file per shard with a line for each session whose targets
    all have a label. A target counts as skipped if its track's prior is at least 0.5,
    and as played without a prior. A session in several shards belongs to the lowest.
    Shards whose two files don't match are left out and listed in ``rejected_shards``
    beside the files.
    """
    plays = with_prior(split_play_log(spark, data_dir).filter("has_history"), tables.read_track_prior(spark, data_dir))
    guess = F.coalesce(threshold(nan_to_null(F.col("percent_total"))), F.lit(0))
    target = F.struct(F.col("session_position").alias("p"), F.col("skip_2").cast("int").alias("truth"), guess.alias("guess"))
    sessions = plays.groupBy("session_id").agg(
        F.min("shard").alias("shard"), F.array_sort(F.collect_list(F.when(~F.col("is_history"), target))).alias("targets")
    )
    known = sessions.filter((F.size("targets") > 0) & F.forall("targets", lambda t: t["truth"].isNotNull()))
    digits = lambda name: F.array_join(F.transform("targets", lambda t: t[name].cast("string")), "").alias(name)
    answers = materialize(known.select("session_id", "shard", digits("truth"), digits("guess")))

    folder = os.path.join(job_dir(spark, "grade_answer_files", output), uuid.uuid4().hex)
    if answers.isEmpty():
        return spark.createDataFrame([], "shard int, n_sessions long, mean_average_accuracy double, first_prediction_accuracy double")
    for name in ("truth", "guess"):
        tables.write_answers(answers, os.path.join(folder, name), ["shard"], name)
    graded = materialize(grade_files(spark, os.path.join(folder, "truth"), os.path.join(folder, "guess")))
    graded.filter("n_unpaired > 0").select("shard", "n_unpaired").write.parquet(os.path.join(folder, "rejected_shards"))
    return graded.filter("n_unpaired = 0").drop("n_unpaired")


GRADE_ANSWER_FILES_SQL = f"""
WITH {SPLIT_CTE}, t AS (
  SELECT s.session_id, s.session_position, s.is_history, s.shard, s.skip_2,
         CAST(s.skip_2 = coalesce(p.percent_total >= 0.5 AND NOT isnan(p.percent_total), false) AS INT) AS ok
  FROM split s LEFT JOIN track_prior p ON s.track_id_clean = p.track_id WHERE s.has_history
), home AS (
  SELECT session_id, min(shard) AS shard FROM t GROUP BY 1 HAVING NOT bool_or(NOT is_history AND skip_2 IS NULL)
), ranked AS (
  SELECT session_id, ok, row_number() OVER (PARTITION BY session_id ORDER BY session_position) AS i FROM t WHERE NOT is_history
), running AS (
  SELECT *, sum(ok) OVER (PARTITION BY session_id ORDER BY i) AS hits FROM ranked
), per_session AS (
  SELECT session_id, sum(ok * hits / i) / count(*) AS accuracy, max(CASE WHEN i = 1 THEN ok END) AS first FROM running GROUP BY 1
)
SELECT CAST(shard AS INT) AS shard, count(*) AS n_sessions, avg(accuracy) AS mean_average_accuracy,
       CAST(avg(first) AS DOUBLE) AS first_prediction_accuracy
FROM per_session JOIN home USING (session_id) GROUP BY shard
"""
