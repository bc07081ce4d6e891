"""Plays are moved to their session's task once, whatever is then found by session."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from skiplens import schema as S
from skiplens.operators import cleaning, features, sessions
from skiplens.plans.evaluation import backtest_prior
from skiplens.session import stored


def _plays(spark, rows):
    """Plays from ``(session, position, length, context)``, other columns null."""
    given = spark.createDataFrame(rows, "session_id string, session_position int, session_length int, context_type string")
    return given.select(*[(F.col(n) if n in given.columns else F.lit(None)).cast(t).alias(n) for n, t in S.PLAY_COLUMNS])


def test_cleaning_and_totals_shuffle_once(spark):
    split = sessions.split_halves(cleaning.clean_plays(_plays(spark, [("a", 1, 2, "x"), ("a", 2, 2, "x")])))
    totals = sessions.with_session_totals(split, {"n": F.count(F.lit(1))})
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert sorted((r["session_position"], r["half_size"], r["n"]) for r in totals.collect()) == [(1, 1, 2), (2, 1, 2)]


def test_copies_between_different_rows_of_a_position(spark):
    rows = [("a", 1, 2, "x"), ("a", 1, 2, "y"), ("a", 1, 2, " X "), ("a", 2, 2, None), ("a", 2, 2, ""), ("b", 1, 1, None), ("b", 1, 1, " ")]
    flagged = cleaning.flag_invalid_sessions(_plays(spark, rows)).collect()
    found = sorted((r["session_id"], r["session_position"], r["context_type"] or "", r["reason"] or "") for r in flagged)
    conflict = cleaning.REASON_CONFLICT
    assert found == [("a", 1, "x", conflict), ("a", 1, "y", conflict), ("a", 2, "", conflict), ("b", 1, "", "")]


def test_backtest_saves_no_plays_on_the_way(spark, tmp_path):
    rows = [(f"s{shard}", p, 2, None) for shard in (1, 2) for p in (1, 2)]
    plays = _plays(spark, rows).withColumn("shard", F.substring("session_id", 2, 1).cast("int"))
    plays.withColumn("track_id_clean", F.lit("t")).withColumn("skip_2", F.lit(True)).write.parquet(f"{tmp_path}/play_log.parquet")
    report = backtest_prior(spark, str(tmp_path))
    assert report.inputFiles()  # it reads the log itself, not a saved copy
    assert [tuple(r) for r in report.collect()] == [(2, 1, 1, 0, 1.0, 1.0)]


def test_lag_arrays_are_built_where_the_session_is(spark):
    split = sessions.split_halves(cleaning.clean_plays(_plays(spark, [("a", 1, 2, None), ("a", 2, 2, None), ("b", 1, 2, None)])))
    targets = split.filter("not is_history").withColumn("percent_total", F.lit(0.5)).repartition("track_id_clean")
    table = features.tree_table(split.filter("is_history"), targets, {})
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_collect_list") < plan.index("Exchange hashpartitioning")
    assert {r["session_id"]: r["prior"][0] for r in table.collect()} == {"a": 0.5, "b": None}


def test_tensor_channels_are_laid_out_after_the_shuffle(spark):
    layout = features.SequenceLayout(vocab={}, ranges={}, channels=[("skip_2", "h"), ("percent_total", "t")])
    plays = _plays(spark, [("a", 1, 2, None), ("a", 2, 2, None)]).withColumn("slot", F.lit(1)).withColumn("percent_total", F.lit(0.5))
    tensors = features.sequence_table(plays.withColumn("is_history", sessions.is_history_expr()), layout)
    plan = tensors._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_collect_list") < plan.index("Exchange hashpartitioning")
    assert tensors.first()["tensor"][-1] == [0.0, 0.5]


def test_cleaning_moves_only_columns_that_are_used(spark, tmp_path):
    _plays(spark, [("a", 1, 2, "x"), ("a", 1, 2, "X"), ("a", 2, 2, None)]).write.parquet(f"{tmp_path}/plays")
    counts = cleaning.clean_plays(spark.read.parquet(f"{tmp_path}/plays")).groupBy("shard").count()
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    moved = next(line for line in plan.splitlines() if " AS _row#" in line).split("xxhash64(")[0]
    assert "shard#" in moved and "track_id_clean#" not in moved and "context_type#" not in moved
    assert [r["count"] for r in counts.collect()] == [2]


def test_null_and_value_in_neighbouring_columns_differ(spark):
    play = _plays(spark, [("a", 1, 1, None)])
    plays = play.withColumn("skip_1", F.lit(True)).union(play.withColumn("skip_2", F.lit(True)))
    assert {r["reason"] for r in cleaning.flag_invalid_sessions(plays).collect()} == {cleaning.REASON_CONFLICT}


def test_many_plays_are_sorted_by_more_tasks(spark, monkeypatch):
    plays = _plays(spark, [(str(i), 1, 1, None) for i in range(40)])
    assert cleaning.sort_tasks(plays) is None
    monkeypatch.setattr(cleaning, "PLAYS_PER_TASK", 2)
    tasks = cleaning.sort_tasks(plays)
    assert tasks == 20 and cleaning.clean_plays(plays, tasks).rdd.getNumPartitions() == 20


def test_stored_feature_rows_take_a_small_part_of_their_memory(spark):
    wide = spark.range(2000).select("id", F.array_repeat(F.lit(-1.0), 390).alias("history"))
    kept = stored(wide)
    files = spark.read.format("binaryFile").load(kept.inputFiles()).agg(F.sum("length")).first()[0]
    assert files < 2000 * 390 * 8 / 50
    assert sorted(r["id"] for r in kept.collect()) == list(range(2000))


def test_only_sessions_near_the_wanted_shards_are_judged(spark):
    plays = _plays(spark, [("a", 1, 2, None), ("a", 2, 2, None), ("b", 1, 1, None)])
    plays = plays.withColumn("shard", F.when(F.col("session_id") == "a", F.col("session_position")).otherwise(F.lit(3)))
    near = sessions.near_shards(plays, [2])
    assert near.columns == plays.columns
    assert sorted((r["session_id"], r["shard"]) for r in near.collect()) == [("a", 1), ("a", 2)]
