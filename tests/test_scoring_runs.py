"""Answer runs with an output folder: files, journal, and going on after a stop."""

from __future__ import annotations

import glob
import os

import pytest

from skiplens.plans import grading, profiles


def _lines(folder: str) -> list[str]:
    (path,) = glob.glob(os.path.join(folder, "part-*"))
    with open(path, encoding="utf-8") as f:
        return f.read().splitlines()


def test_ordered_sessions_are_one_file_per_shard(spark, small_dir, tmp_path):
    profiles.ordered_session_export(spark, small_dir, str(tmp_path))
    folders = glob.glob(str(tmp_path / "ordered_sessions" / "shard=*"))
    assert folders
    for folder in folders:
        (path,) = glob.glob(os.path.join(folder, "part-*"))
        seq = [r["seq"] for r in spark.read.parquet(path).coalesce(1).collect()]
        assert seq == list(range(1, len(seq) + 1))


def test_grading_pairs_lines_and_rejects_unequal_files(spark, tmp_path):
    """Made-up answer files: shard 1 matches, 2 lacks a line, 3 has a short line."""
    files = {"truth": {1: "101\n0\n", 2: "1\n1\n", 3: "11\n"}, "guess": {1: "100\n0\n", 2: "1\n", 3: "1\n"}}
    for name, shards in files.items():
        for shard, text in shards.items():
            folder = tmp_path / name / f"shard={shard}"
            folder.mkdir(parents=True)
            (folder / "part-0.txt").write_text(text)
    grade = lambda guess: {r[0]: tuple(r)[1:] for r in grading.grade_files(spark, f"{tmp_path}/truth", f"{tmp_path}/{guess}").collect()}
    assert grade("guess") == {1: (2, pytest.approx((2 / 3 + 1) / 2), 1.0, 0), 2: (2, None, None, 1), 3: (1, None, None, 1)}
    assert grade("truth") == {1: (2, 1.0, 1.0, 0), 2: (2, 1.0, 1.0, 0), 3: (1, 1.0, 1.0, 0)}
