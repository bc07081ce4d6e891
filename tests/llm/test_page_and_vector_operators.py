"""Archives, addresses, licences and vectors, on small rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skiplens.llm import license_scan, url_rules, vector_search, web_archive


def test_archives_give_back_every_page(spark, tmp_path):
    big = "é" * 700
    tricky = "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n" * 3
    rows = [(1, "http://a.org/x", big), (2, "http://a.org/y", big), (3, None, big), (4, "http://b.org/\r\n?q", "small"), (5, "http://b.org", "small"), (6, "x", None), (7, "http://a.org/x", tricky), (None, "http://c.org", big), (7, "http://a.org/x", tricky)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("captured_at", F.timestamp_seconds(100 - F.coalesce("page_id", F.lit(0))))
    web_archive.write_archives(pages.repartition(3), str(tmp_path / "archive"))
    found = web_archive.capture_index(spark, str(tmp_path / "archive")).collect()
    want = [(i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), "revisit" if i in (1, 2) else "response", 3 if i in (1, 2) else None) for i, _, h in rows]
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert [(r.url_key, r.captured_at) for r in found] == sorted((r.url_key, r.captured_at) for r in found)
    web_archive.write_archives(pages.limit(0), str(tmp_path / "empty"))
    assert web_archive.capture_index(spark, str(tmp_path / "empty")).count() == 0


def test_archives_compressed_by_record_are_read_whole():
    records = [f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode() for block in ("one", "", "three")]
    for content in (b"".join(map(gzip.compress, records)), gzip.compress(b"".join(records)), b"".join(records)):
        assert [block for _, block in web_archive.read_records(content)] == [b"one", b"", b"three"]


def test_loser_tree_merges_any_number_of_runs():
    pick = random.Random(4)
    for count in range(9):
        runs = [sorted((str(pick.randrange(20)), "", i, None, 0, "", "", None, f"a{n}", i) for i in range(pick.randrange(12))) for n in range(count)]
        runs = [sorted(run, key=web_archive._order) for run in runs]
        assert list(web_archive.merge_runs(runs)) == sorted((e for run in runs for e in run), key=web_archive._order)


def test_rule_list_and_mined_rules(spark):
    rows = [("http://A.Example.com/en/1", "example.com/en/", "block"), ("http://www.example.com/en/1", "www.example.com/en/", "allow"), ("http://x.com/de/", "com/", "allow"),
            ("http://notexample.com/en/", "com/", "allow"), ("http://x.net/fr/1", "net/fr/", "block"), ("x.net/fr/1", None, "allow"), (None, None, "allow"), ("http://x.com", None, "allow")]
    training = [(f"http://s{i}.net/es/{i}?spam=1", "net/es/", "block") for i in range(50)] + [(f"http://s{i}.com/es/{i}", "com/", "allow") for i in range(50)]
    mined = [("http://q.org/es/5?spam=2", None, "block"), ("http://q.org/es/5", None, "allow")]
    every = rows + training + mined
    pages = spark.createDataFrame([(i, url, "clash") for i, (url, _, _) in enumerate(every)], "page_id long, url string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages).collect()}
    assert found == {i: (rule, verdict) for i, (_, rule, verdict) in enumerate(every)}
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_parts_that_occur_together_are_mined_as_one(spark):
    keys = "&".join(f"k{i}=1" for i in range(30))
    rows = [(i, f"http://s{i}.net/{'es' if i % 2 else 'shop'}/{i}?{keys}") for i in range(300)]
    found = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    # Half of these addresses are on the list, which says nothing about the others.
    assert all((r.rule, r.verdict) == (("net/es/", "block") if r.page_id % 2 else (None, "allow")) for r in found)


def test_licences_from_notices_and_directories(spark):
    rows = [
        ("a/LICENSE", "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
        ("a/b/c/code.py", "no notice here"), ("a/own.py", "# Licensed under the Apache License, Version 2.0\nx = 1"), ("a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("d/code.py", "nothing"), (None, "nothing"), ("a/b/null.py", None), ("a/b/c/code.py", "no notice here"), ("ab/code.py", ""),
    ]
    files = spark.createDataFrame([(p, t, "clash") for p, t in rows], "path string, text string, license string")
    found = sorted(((r.path, r.license, r.found_in) for r in license_scan.scan_licenses(files).collect()), key=repr)
    assert found == sorted([
        ("a/LICENSE", "MIT", "a/LICENSE"), ("a/b/c/code.py", "GPL-3.0", "a/b"), ("a/b/c/code.py", "GPL-3.0", "a/b"), ("a/own.py", "Apache-2.0", "a/own.py"),
        ("a/b/COPYING", "GPL-3.0", "a/b/COPYING"), ("d/code.py", None, None), (None, None, None), ("a/b/null.py", "GPL-3.0", "a/b"), ("ab/code.py", None, None),
    ], key=repr)
    assert license_scan.scan_licenses(files.limit(0)).count() == 0


def test_reserved_rights_are_not_licensed_from_above(spark):
    bsd = "Copyright Someone\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    rows = [("a/LICENSE", "Released under the MIT License"), ("a/NOTICE", "All rights reserved."), ("a/closed.py", "x = 1\nAll rights reserved."), ("a/open.py", bsd), ("a/plain.py", "x = 1")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: (r.license, r.found_in) for r in found} == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/NOTICE": ("proprietary", "a/NOTICE"), "a/closed.py": ("proprietary", "a/closed.py"),
        "a/open.py": ("BSD-3-Clause", "a/open.py"), "a/plain.py": ("MIT", "a"),
    }


def test_common_words_around_a_licence_weigh_little_in_any_number_of_files(spark):
    notice = "This file is released under the MIT License"
    for count in (30, 3000):
        files = spark.range(count).select(F.col("id").cast("string").alias("path"), F.when(F.col("id") % 3 == 0, notice).otherwise("this file is under the desk").alias("text"))
        found = license_scan.scan_licenses(files).groupBy("license").count().collect()
        assert {r.license: r["count"] for r in found} == {"MIT": count // 3, None: count - count // 3}


@pytest.mark.parametrize("rows", [(1024, 4096), (7, 30)])
def test_vector_search_equals_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr(vector_search, "QUERY_ROWS", rows[0])
    monkeypatch.setattr(vector_search, "TILE_ROWS", rows[1])
    draw = np.random.default_rng(2)
    vectors = {i: draw.integers(-9, 10, 8).astype(float).tolist() for i in range(1, 200)}
    vectors |= {i: vectors[1] for i in range(200, 260)}
    odd = [(300, None), (320, [0.0] * 8), (340, [float("nan")] + [1.0] * 7), (360, [float("inf")] * 8), (380, [1.0, 2.0]), (381, [3.0, None]), (None, [1.0] * 8), (20, vectors[20])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    got = sorted((r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in vector_search.nearest_vectors(table.filter("vec_id % 20 = 0"), table).collect())
    want = []
    for query in range(20, 260, 20):
        scores = sorted((-round(float(np.dot(vectors[query], v)), 9), i) for i, v in vectors.items() if i != query)
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)]
    assert got == want
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0
