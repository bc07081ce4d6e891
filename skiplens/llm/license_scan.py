"""Find the licence of every file in a tree of files.

Passages that speak of licences are compared with templates: both become sparse vectors
of words weighted by how rare the words are in the whole tree, and the largest cosine
names the licence. Files without a notice of their own take the licence of the nearest
directory above them that has a licence file. All of it is DataFrame expressions, joins
and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiplens.llm.storage import stored

# Grants nothing by itself and stands in many licences too, so any other match goes before it.
RESERVATION = "All rights reserved"
# Opening words of common licences and of the notices that refer to them.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 terms and conditions for use, reproduction, and distribution"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("proprietary", "All rights reserved. No part may be reproduced or distributed without prior written permission"),
    ("proprietary", RESERVATION),
]
NOTICE = r"(?i)licen[cs]e|copyright|\ball rights reserved\b|\bpublic domain\b|permission is hereby|redistribution and use"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
LEAST_COSINE = 0.6
RESULTS = ["license", "cosine", "found_in"]


def _words(text: str | Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.+]+|\.(?!\p{N})"), lambda w: w != "")


def _weights(passages: DataFrame, rarity: DataFrame, unseen: Column) -> DataFrame:
    """``key``, ``word`` and its share of the passage's length-1 vector."""
    counts = passages.select("key", F.explode(_words("passage")).alias("word")).groupBy("key", "word").count()
    weighed = counts.join(rarity, "word", "left").withColumn("w", F.col("count") * F.coalesce("rarity", unseen))
    length = weighed.groupBy("key").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    return weighed.join(length, "key").select("key", "word", (F.col("w") / F.col("length")).alias("w"))


def name_passages(files: DataFrame, passages: DataFrame, text_col: str, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_COSINE) -> DataFrame:
    """``passage``, ``license`` and ``cosine`` of the distinct passages like a template.

    ``specific`` is false where only the bare reservation of all rights is like the passage.
    """
    spark = files.sparkSession
    known = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates)], "key long, license string, passage string")
    found = stored(passages.select("passage").distinct().withColumn("key", F.xxhash64("passage")))
    # How many files hold each word of the passages and templates, counted over whole texts.
    vocabulary = stored(found.select("passage").union(known.select("passage")).select(F.explode(_words("passage")).alias("word")).distinct())
    held = files.select(F.explode(F.array_distinct(_words(text_col))).alias("word")).groupBy("word").count().join(vocabulary, "word", "left_semi")
    total = files.count()
    rarity = stored(held.select("word", (F.log((1.0 + total) / (1 + F.col("count"))) + 1).alias("rarity")))
    # Only words of templates can be in no file.
    unseen = F.lit(1.0) + F.log(F.lit(1.0 + total))

    ours, theirs = _weights(found, rarity, unseen), _weights(known, rarity, unseen)
    scores = ours.join(theirs.select(F.col("key").alias("template"), "word", F.col("w").alias("v")), "word").groupBy("key", "template").agg(F.sum(F.col("w") * F.col("v")).alias("cosine"))
    close = scores.withColumn("cosine", F.round("cosine", 9)).filter(F.col("cosine") >= least)
    bare = [i for i, (_, text) in enumerate(templates) if text == RESERVATION]
    # Of equally close templates the earlier one counts.
    best = close.groupBy("key").agg(F.max(F.struct((~F.col("template").isin(bare)).alias("specific"), "cosine", (-F.col("template")).alias("rank"))).alias("best"))
    named = best.join(known.select((-F.col("key")).alias("rank"), "license"), F.col("best.rank") == F.col("rank"))
    return found.join(named, "key").select("passage", "license", "best.cosine", "best.specific")


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_COSINE) -> DataFrame:
    """Add ``license``, ``cosine`` and ``found_in`` to every file.

    Every line of a file that speaks of licences is compared with the templates; the
    closest one names the file's licence if its cosine reaches ``least``, and ``found_in``
    is then the file's own path. Otherwise the licence comes from the nearest directory
    above that holds a licence file (``LICENSE``, ``COPYING``, ``NOTICE``), and ``found_in``
    is that directory, empty for the root. All three are null if there is none. A bare
    "All rights reserved" makes a file proprietary unless another notice in it names a licence.

    Columns of these names are replaced. A null text has no notice; a null path has no
    directory. Of several licence files in a directory the closest match counts, then the
    first name. Repeated rows get equal results. An empty table gives an empty result.
    """
    files = files.drop(*RESULTS)
    lines = F.filter(F.transform(F.split(text_col, "\r?\n"), F.trim), lambda line: line.rlike(NOTICE))
    noted = files.filter(F.col(text_col).rlike(NOTICE)).select(F.col(path_col).alias("__path"), F.col(text_col).alias("__text"), F.explode(lines).alias("passage"))
    named = stored(name_passages(files, noted, text_col, templates, least))

    # A file is told apart by its path and text, so that repeated or missing paths do no harm.
    key = lambda path, text: F.xxhash64(F.coalesce(path, F.lit("")), path.isNull(), text)
    best = F.max(F.struct("specific", "cosine", "license"))
    own = stored(noted.join(named, "passage").groupBy(key(F.col("__path"), F.col("__text")).alias("__key")).agg(best.alias("own"), F.first("__path").alias("__path")))
    folder = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    name = F.regexp_extract("__path", "([^/]*)$", 1)
    above = stored(own.filter(name.rlike(LICENSE_FILE)).groupBy(folder(F.col("__path")).alias("folder")).agg(F.max("own").alias("theirs")))

    # Each directory with files looks up all directories above it, once.
    steps = F.split("__folder", "/")
    folders = files.select(folder(F.col(path_col)).alias("__folder")).filter("__folder is not null").distinct()
    upward = folders.select("__folder", F.explode(F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/")))).alias("folder"))
    nearest = stored(upward.join(above, "folder").groupBy("__folder").agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "theirs")).alias("near")))

    rows = files.withColumn("__key", key(F.col(path_col), F.col(text_col))).withColumn("__folder", folder(F.col(path_col)))
    rows = rows.join(own.drop("__path"), "__key", "left").join(nearest, "__folder", "left")
    from_own = F.col("own").isNotNull()
    return (
        rows.withColumn("license", F.coalesce("own.license", "near.theirs.license")).withColumn("cosine", F.coalesce("own.cosine", "near.theirs.cosine"))
        .withColumn("found_in", F.when(from_own, F.col(path_col)).otherwise(F.col("near.folder"))).drop("__key", "__folder", "own", "near")
    )
