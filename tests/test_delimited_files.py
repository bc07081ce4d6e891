"""Headed CSV shards, vocabulary files and file listings give what Parquet tables give."""

from __future__ import annotations

import pytest

from skiplens import schema as S
from skiplens.sources import tables

from .conftest import normalized


@pytest.fixture(scope="module")
def csv_dir(spark, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    for name, files in (("play_log", 5), ("track_prior", 1), ("track_catalog", 2)):
        rows = spark.read.parquet(tables.table_path(small_dir, name)).repartition(files)
        # Columns in another order, and blanks around categories kept.
        rows = rows.select(*reversed(rows.columns))
        writer = rows.write.option("header", True)
        writer.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, escape='"').csv(str(folder / f"{name}.csv"))
    return str(folder)


def test_text_readers_read_what_the_parquet_readers_read(spark, small_dir, csv_dir):
    plays = tables.read_session_csv(spark, f"{csv_dir}/play_log.csv")
    assert plays.select("source_file").distinct().count() == 5
    same = [
        (plays.drop("source_file"), tables.read_play_log(spark, small_dir)),
        (tables.read_item_csv(spark, f"{csv_dir}/track_catalog.csv"), tables.read_track_catalog(spark, small_dir)),
        (tables.read_prior_csv(spark, f"{csv_dir}/track_prior.csv"), tables.read_track_prior(spark, small_dir)),
    ]
    for got, want in same:
        assert got.dtypes == want.dtypes
        assert normalized(got.collect()) == normalized(want.collect())


def test_text_survives_quotes_breaks_and_other_headers(spark, tmp_path):
    # Made-up values with everything that a careless reader trips over.
    (tmp_path / "a_7.csv").write_text('x,name,n\n9,"a ""quoted"", b",1\n,"two\nlines\r\n",\n9," é\t",3\n', newline="")
    (tmp_path / "b_12.csv").write_text('n,"name",name\r\n4,"",other\r\n5,,\r\n-6,back\\slash,z\r\n5,,\r\n', newline="")
    (tmp_path / "c_1.csv").write_text("")
    columns = [("name", "string"), ("n", "int"), ("source_file", "string")]
    got = tables.read_headed_csv(spark, str(tmp_path), columns)
    want = [('a "quoted", b', 1), ("two\nlines\r\n", None), (" é\t", 3), ("", 4), (None, 5), ("back\\slash", -6), (None, 5)]
    assert sorted(((r.name, r.n) for r in got.collect()), key=repr) == sorted(want, key=repr)
    assert {r.source_file for r in got.collect()} == {"a_7.csv", "b_12.csv"}
    with pytest.raises(tables.MissingColumnsError, match="shard"):
        tables.read_headed_csv(spark, str(tmp_path), [*columns, ("shard", "int")])
    (tmp_path / "none").mkdir()
    (tmp_path / "none" / "d_1.csv").write_text("")
    assert tables.read_headed_csv(spark, str(tmp_path / "none"), columns).count() == 0


def test_csv_without_a_needed_column_is_refused(spark, tmp_path):
    (tmp_path / "prior.csv").write_text("track_id,other\nt_1,0.5\n")
    with pytest.raises(tables.MissingColumnsError, match="percent_total"):
        tables.read_prior_csv(spark, str(tmp_path / "prior.csv"))


@pytest.mark.parametrize("end", ["", "\n", "\r\n"])
def test_vocabulary_lines_keep_their_numbers(spark, tmp_path, end):
    path = tmp_path / "context.txt"
    path.write_text("radio\r\ncharts\n\nradio" + end)
    got = tables.read_vocabulary_text(spark, str(path), "context_type")
    assert [tuple(r) for r in got.orderBy("line_no").collect()] == [
        ("context_type", 1, "radio"),
        ("context_type", 2, "charts"),
        ("context_type", 3, ""),
        ("context_type", 4, "radio"),
    ]
    assert got.columns == S.column_names(S.VOCAB_COLUMNS)


def test_shards_are_numbered_in_name_order(spark, tmp_path):
    for name in ("log_2.csv", "log_10.csv", "log_1.csv", "notes.txt"):
        (tmp_path / name).write_text("x\n")
    found = tables.list_shards(spark, str(tmp_path), r"^log_\d+\.csv$").orderBy("shard_index").collect()
    assert [(r["shard_index"], r["file_name"]) for r in found] == [(1, "log_1.csv"), (2, "log_10.csv"), (3, "log_2.csv")]
