"""Hand-built rows with known answers: the metric, blends, votes, slots and
cleaning edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skiplens import schema as S
from skiplens.functions.columns import blend_expression, clean_category, threshold
from skiplens.operators import cleaning, features, sessions


def _scored(spark, sessions_):
    rows = []
    for sid, labels, scores in sessions_:
        for h, (y, p) in enumerate(zip(labels, scores), start=1):
            rows.append((sid, h, y, p))
    df = spark.createDataFrame(rows, "session_id string, slot int, label int, p double")
    return df.withColumn("correct", (F.col("label") == threshold("p")).cast("int"))


def test_blend_ties_and_votes(spark):
    rows = [(0.75, 0.5, 0.5, 1.25), (0.25, 0.25, 0.25, 3.75), (0.125, 0.75, 0.875, 2.5)]
    df = spark.createDataFrame(rows, "p5 double, p6 double, p7 double, t double")
    out = df.select(*[threshold(blend_expression(b, "t", "p5", "p6", "p7")).alias(f"b{b}") for b in (1, 2, 3, 4)])
    got = [tuple(r) for r in out.collect()]
    assert got == [(1, 0, 1, 1), (0, 1, 0, 1), (1, 1, 1, 0)]


def _plays(spark, rows):
    base = {name: None for name, _ in S.PLAY_COLUMNS}
    full = []
    for r in rows:
        row = dict(base)
        row.update(r)
        full.append(tuple(row[name] for name, _ in S.PLAY_COLUMNS))
    schema = ", ".join(f"{n} {t}" for n, t in S.PLAY_COLUMNS)
    return spark.createDataFrame(full, schema)


def test_split_slots_with_odd_length_and_gap(spark):
    # Length 5: history is positions 1-2, targets 3-5; position 4 is missing.
    plays = _plays(
        spark,
        [
            {"session_id": "a", "session_position": p, "session_length": 5, "shard": 0}
            for p in (1, 2, 3, 5)
        ]
        + [{"session_id": "b", "session_position": 1, "session_length": 1, "shard": 0}],
    )
    split = {(r["session_id"], r["session_position"]): r for r in sessions.split_halves(plays).collect()}
    assert split[("a", 1)]["is_history"] and split[("a", 1)]["slot"] == 2
    assert split[("a", 2)]["slot"] == 1
    assert split[("a", 3)]["slot"] == 3 - (5 - 2) and split[("a", 5)]["slot"] == 2
    assert not split[("b", 1)]["is_history"] and not split[("b", 1)]["has_history"]


def test_conflicting_rows_quarantine_the_session(spark):
    # Made-up plays: session "c" holds two different rows for position 1.
    plays = _plays(
        spark,
        [
            {"session_id": "c", "session_position": 1, "session_length": 2, "track_id_clean": "t_1", "shard": 1},
            {"session_id": "c", "session_position": 1, "session_length": 2, "track_id_clean": "t_2", "shard": 1},
            {"session_id": "d", "session_position": 1, "session_length": 2, "context_type": " Radio\t", "shard": 1},
            {"session_id": "d", "session_position": 1, "session_length": 2, "context_type": " Radio\t", "shard": 1},
            {"session_id": "e", "session_position": 3, "session_length": 2, "shard": 1},
        ],
    )
    clean = cleaning.clean_plays(plays).collect()
    assert [(r["session_id"], r["context_type"]) for r in clean] == [("d", "radio")]
    reasons = {r["session_id"]: r["reason"] for r in cleaning.quarantined_plays(plays).collect()}
    assert set(reasons) == {"c", "e"}


def test_category_cleaning(spark):
    df = spark.createDataFrame([(" TrackDone\t",), ("",), ("  ",), (None,)], "v string")
    assert [r[0] for r in df.select(clean_category("v")).collect()] == ["trackdone", None, None, None]


def test_sequence_tensor_layout_pads_on_the_left(spark):
    # Made-up session of length 10: history positions 1-5, targets 6-10.
    vocab = {c: [] for c in S.CATEGORY_COLUMNS}
    layout = features.SequenceLayout(vocab=vocab, ranges={})
    rows = []
    for p in range(1, 11):
        hist = p <= 5
        rows.append(
            {
                "session_id": "s",
                "shard": 0,
                "is_history": hist,
                "slot": (5 - p + 1) if hist else p - 5,
                "track_id_clean": None,
                "percent_total": None if hist else float(p),
                "skip_2": True,
                "skip_1": None,
                "skip_3": None,
                "context_switch": None,
                "no_pause_before_play": None,
                "short_pause_before_play": None,
                "long_pause_before_play": None,
                "hist_user_behavior_n_seekfwd": None,
                "hist_user_behavior_n_seekback": None,
                "hist_user_behavior_is_shuffle": None,
                "hist_user_behavior_reason_end": None,
                "hist_user_behavior_reason_start": None,
                "context_type": None,
                "hour_of_day": None,
                "premium": None,
            }
        )
    cols = sorted(rows[0])
    extra = [c for c, _ in layout.channels if c not in rows[0] and not c.startswith("hour_")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ", ".join(
        f"{c} {'string' if c in ('session_id', 'track_id_clean', 'hist_user_behavior_reason_end', 'hist_user_behavior_reason_start', 'context_type') else 'boolean' if c in ('is_history', 'skip_2', 'skip_1', 'skip_3', 'hist_user_behavior_is_shuffle', 'premium') else 'double' if c == 'percent_total' else 'int'}"
        for c in cols
    ))
    for c in set(extra):
        df = df.withColumn(c, F.lit(None).cast("double"))
    tensor = features.sequence_table(df, layout).first()["tensor"]
    assert len(tensor) == 10 and all(len(step) == len(layout.channels) for step in tensor)
    skip = [n for n, _ in layout.channels].index("skip_2")
    prior = [n for n, half in layout.channels].index("percent_total")
    assert [step[skip] for step in tensor] == [0.0] * 5 + [1.0] * 5
    # Targets run backwards: step 10 holds horizon 1 (position 6).
    assert [step[prior] for step in tensor] == [0.0] * 5 + [10.0, 9.0, 8.0, 7.0, 6.0]


def test_weekday_names(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 2),), (None,)], "d date")
    from skiplens.functions.columns import weekday_name

    assert [r[0] for r in df.select(weekday_name("d")).collect()] == ["Monday", None]
