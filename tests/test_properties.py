"""Jobs without a single exact answer, checked against brute force, exact
round trips and their own laws."""

from __future__ import annotations

import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from skiplens.plans import evaluation, features, profiles, sketches

from .conftest import scale_dir


def test_bag_sample_is_stable_and_avoids_the_holdout(spark):
    data_dir = scale_dir("sf0.01")
    first = evaluation.bag_shard_sample(spark, data_dir, bags=5, shards_per_bag=4, seed=11).collect()
    again = evaluation.bag_shard_sample(spark, data_dir, bags=5, shards_per_bag=4, seed=11).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    highest = spark.read.parquet(os.path.join(data_dir, "play_log.parquet")).agg(F.max("shard")).first()[0]
    per_bag = {}
    for r in first:
        assert r["shard"] != highest
        per_bag.setdefault(r["bag"], set()).add(r["shard"])
    assert sorted(per_bag) == [1, 2, 3, 4, 5] and all(len(v) == 4 for v in per_bag.values())
    other = evaluation.bag_shard_sample(spark, data_dir, bags=5, shards_per_bag=4, seed=12).collect()
    assert sorted(map(tuple, first)) != sorted(map(tuple, other))


def test_track_reach_is_within_tolerance(spark):
    data_dir = scale_dir("sf0.01")
    approx = {r["track_id"]: r["approx_sessions"] for r in sketches.approx_track_reach(spark, data_dir).collect()}
    exact = {r["track_id"]: r["n_sessions"] for r in sketches.exact_track_reach(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    for track, n in exact.items():
        assert abs(approx[track] - n) <= max(0.05 * n, 3 if n < 1000 else 0)


def test_top_tracks_hold_every_heavy_track(spark):
    data_dir = scale_dir("sf0.01")
    top = sketches.approx_top_tracks(spark, data_dir).collect()
    con = duckdb.connect()
    counts = con.execute(
        f"SELECT track_id_clean, count(*) FROM read_parquet('{data_dir}/play_log.parquet') "
        "WHERE track_id_clean IS NOT NULL GROUP BY 1"
    ).fetchall()
    total = sum(n for _, n in counts)
    exact = dict(counts)
    listed = {r["track_id"]: r["est_plays"] for r in top}
    assert len(top) <= 100 and [r["rank"] for r in top] == list(range(1, len(top) + 1))
    for track, n in exact.items():
        if n >= 0.01 * total:
            assert track in listed
    for track, est in listed.items():
        assert abs(est - exact[track]) <= 0.001 * total and exact[track] >= 0.009 * total


def test_score_quantiles_have_small_rank_error(spark):
    data_dir = scale_dir("sf0.01")
    rows = sketches.approx_score_quantiles(spark, data_dir).collect()
    con = duckdb.connect()
    values = con.execute(
        f"""SELECT model, CASE WHEN model = 'trees' THEN prediction / 5 ELSE prediction END
            FROM (SELECT DISTINCT * FROM read_parquet('{data_dir}/model_scores.parquet'))
            WHERE prediction IS NOT NULL AND NOT isnan(prediction)"""
    ).fetchall()
    per_model = {}
    for m, v in values:
        per_model.setdefault(m, []).append(v)
    for r in rows:
        vals = sorted(per_model[r["model"]])
        assert r["n"] == len(vals)
        rank = sum(1 for v in vals if v <= r["value"])
        assert abs(rank - r["q"] * len(vals)) <= 0.01 * len(vals) + 1


def test_answer_files_are_in_session_order(spark):
    data_dir = scale_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="skiplens-answers-")
    result = profiles.true_answer_strings(spark, data_dir, output=out)
    shard = result.agg(F.min("shard")).first()[0]
    expected = [
        (r["answer"] or "")
        for r in result.filter(F.col("shard") == shard).orderBy("session_id").collect()
    ]
    folder = os.path.join(out, "true_answers", f"shard={shard}")
    lines = []
    for name in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
        with open(os.path.join(folder, name)) as handle:
            lines += handle.read().splitlines()
    assert lines == expected


def test_sequence_tensor_shape(spark):
    data_dir = scale_dir("sf0.001")
    rows = features.sequence_tensor_table(spark, data_dir).collect()
    labels = features.label_vectors(spark, data_dir).collect()
    assert {r["session_id"] for r in rows} == {r["session_id"] for r in labels}
    for r in rows:
        assert len(r["tensor"]) == 10 and all(len(step) == 119 for step in r["tensor"])
        assert all(v is not None for step in r["tensor"] for v in step)


def test_split_holds_for_one_very_large_session(spark):
    """One session far larger than the rest (with a gap) among small ones,
    spread over many partitions: half sizes and slots equal a plain count."""
    from skiplens.operators import sessions

    rows = [("hot", p, 6001) for p in range(1, 6002) if p != 17]
    rows += [(f"s{i}", p, 5 + i % 4) for i in range(40) for p in range(1, 5 + i % 4 + 1) if (i, p) != (3, 2)]
    plays = spark.createDataFrame(rows, "session_id string, session_position int, session_length int").repartition(
        16, "session_position"
    )
    got = {
        (r["session_id"], r["session_position"]): (r["is_history"], r["half_size"], r["slot"], r["has_history"])
        for r in sessions.split_halves(plays).collect()
    }
    expected = {}
    by_session = {}
    for sid, pos, length in rows:
        by_session.setdefault(sid, []).append((pos, length))
    for sid, plays_of in by_session.items():
        n_hist = sum(1 for pos, length in plays_of if 2 * pos <= length)
        for pos, length in plays_of:
            is_hist = 2 * pos <= length
            half = n_hist if is_hist else len(plays_of) - n_hist
            slot = half - pos + 1 if is_hist else pos - (length - half)
            expected[(sid, pos)] = (is_hist, half, slot, n_hist > 0)
    assert got == expected
