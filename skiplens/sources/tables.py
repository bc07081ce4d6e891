"""Readers for the session log, catalogue, prior, vocabularies, scores and journal.

Every reader selects columns by name and casts them to the library's types, so
extra columns are ignored and reordered files read the same. Tables are Parquet
unless the session setting ``spark.skiplens.tableFormat`` says ``csv``: then each
job reads headed CSV files from ``<name>.csv``, one file or a folder of shards.
"""

from __future__ import annotations

import csv
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiplens import schema as S


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs."""


def select_typed(df: DataFrame, columns: list[tuple[str, str]], table: str = "input") -> DataFrame:
    """Keep ``columns`` by name, cast to their types; raise when one is absent."""
    present = set(df.columns)
    missing = [name for name, _ in columns if name not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks columns {missing}")
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns])


TABLE_FORMAT_CONF = "spark.skiplens.tableFormat"


def table_format(spark: SparkSession) -> str:
    kind = spark.conf.get(TABLE_FORMAT_CONF, "parquet")
    if kind not in ("parquet", "csv"):
        raise ValueError(f"{TABLE_FORMAT_CONF} must be parquet or csv, not {kind}")
    return kind


def table_path(data_dir: str, name: str, kind: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{kind}")


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[tuple[str, str]]) -> DataFrame:
    kind = table_format(spark)
    path = table_path(data_dir, name, kind)
    return read_headed_csv(spark, path, columns, name) if kind == "csv" else select_typed(spark.read.parquet(path), columns, name)


def read_play_log(spark: SparkSession, data_dir: str, name: str = "play_log") -> DataFrame:
    """Labelled plays (or, with ``name='scoring_history'``, unlabelled history)."""
    return read_table(spark, data_dir, name, S.PLAY_COLUMNS)


def read_scoring_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_play_log(spark, data_dir, "scoring_history")


def read_scoring_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_targets", S.TARGET_COLUMNS)


def read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores", S.SCORE_COLUMNS)


def read_track_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_catalog", S.CATALOG_COLUMNS)


def read_track_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_prior", S.PRIOR_COLUMNS)


def read_vocab_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vocab_entries", S.VOCAB_COLUMNS)


def read_journal(spark: SparkSession, data_dir: str, name: str = "finished_shards") -> DataFrame:
    return read_table(spark, data_dir, name, S.JOURNAL_COLUMNS)


# --- delimited text -------------------------------------------------------------


# What stands for a missing value while a file is parsed, so that a quoted empty text stays a text.
_NO_VALUE = "\x00missing\x00"


def _headers(spark: SparkSession, paths: str | list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files under ``paths`` by the column names in their first line.

    Only first lines are read, one small job for each file and several at a time.
    """
    files = [unquote(f) for f in spark.read.text(paths).inputFiles()]

    def header(file: str) -> tuple[str, ...]:
        line = spark.read.text(file).first()
        return tuple(next(csv.reader([line.value.lstrip("\ufeff")]), ())) if line else ()

    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(max_workers=16) as pool:
        for file, names in sorted(zip(files, pool.map(header, files))):
            found.setdefault(names, []).append(file)
    return found


def read_headed_csv(spark: SparkSession, paths: str | list[str], columns: list[tuple[str, str]], table: str = "csv") -> DataFrame:
    """Headed CSV files as one table of ``columns``, found by name in each file's own header.

    Text comes back as it was written: a quoted value may hold commas, doubled quotes,
    line breaks and outer blanks. Nothing between two commas is null, two quotes are an
    empty text. Other columns are ignored, and files may order theirs differently.
    ``source_file`` among the columns gives the name of each row's file. A file without a
    needed column is refused, one without any line has no rows. A file is parsed by one
    task, as a quoted line break can't be told from the end of a row in its middle.
    """
    parts = []
    for names, files in _headers(spark, paths).items():
        if not names:
            continue
        # Columns are bound by place within one header, so repeated names do no harm.
        schema = ", ".join(f"c{i} string" for i in range(len(names)))
        reader = spark.read.schema(schema).options(header=True, multiLine=True, quote='"', escape='"', nullValue=_NO_VALUE)
        places = {name: F.col(f"c{i}") for i, name in reversed(list(enumerate(names)))} | {"source_file": F.col("_metadata.file_name")}
        wanted = [name for name, _ in columns if name in places]
        parts.append(select_typed(reader.csv(files).select(*[places[n].alias(n) for n in wanted]), columns, table))
    empty = spark.createDataFrame([], ", ".join(f"`{name}` {kind}" for name, kind in columns))
    return reduce(DataFrame.unionByName, parts) if parts else empty


def read_session_csv(spark: SparkSession, paths: str | list[str], columns=S.PLAY_COLUMNS, shard_pattern: str | None = None) -> DataFrame:
    """Headed CSV shards of the session log, with the file name as ``source_file``.

    With ``shard_pattern`` the log has no shard column: the pattern's first group,
    matched in each file's name, is the shard.
    """
    stored = [c for c in columns if not shard_pattern or c[0] != "shard"]
    plays = read_headed_csv(spark, paths, [*stored, ("source_file", "string")], "session csv")
    if shard_pattern:
        plays = plays.withColumn("shard", F.regexp_extract("source_file", shard_pattern, 1).cast("int"))
    return plays.select(*[name for name, _ in columns], "source_file")


def read_item_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Catalogue files as headed CSV; several overlapping files read as one table."""
    return read_headed_csv(spark, paths, S.CATALOG_COLUMNS, "catalogue csv")


def read_prior_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_headed_csv(spark, path, S.PRIOR_COLUMNS, "prior csv")


def read_vocabulary_text(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A headerless one-value-per-line vocabulary file as ``(vocabulary, line_no, value)``.

    Blank lines count, but a line break at the end of the file ends its last line and
    begins no further one. ``line_no`` is the position of each line in its file, so each
    file is read whole; vocabulary files are a few dozen lines by design.
    """
    whole = spark.read.text(path, wholetext=True).filter("value != ''")
    lines = F.split(F.regexp_replace("value", r"\r?\n\z", ""), "\r?\n")
    return whole.select(F.posexplode(lines).alias("pos", "value")).select(
        F.lit(name).alias("vocabulary"), (F.col("pos") + 1).cast("int").alias("line_no"), "value"
    )


def list_shards(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Files directly under ``path`` whose name matches the regex ``pattern``.

    ``shard_index`` is the 1-based position of the name in sorted order, the
    index that holdout and sampling choices refer to. Only file names are read.
    """
    from pyspark.sql import Window

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", False)
        .load(path)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("file_path"))
        .filter(F.col("file_name").rlike(pattern))
    )
    return files.withColumn("shard_index", F.row_number().over(Window.orderBy("file_name")))


SCORE_FILE_SCHEMA = "session_id string, session_position int, prediction double"


def write_scores(df: DataFrame, path: str, by_shard: bool = False) -> None:
    """Write ``session_id session_position prediction`` as gzipped, space-separated,
    headerless, unquoted text, rows in session and position order. With
    ``by_shard`` each shard has its own folder, and only the folders of the
    shards in ``df`` are replaced."""
    columns = ["session_id", "session_position", "prediction"]
    if by_shard:
        ordered = df.select("shard", *columns).repartition("shard").sortWithinPartitions("shard", *columns[:2])
        writer = ordered.write.partitionBy("shard").option("partitionOverwriteMode", "dynamic")
    else:
        writer = df.select(*columns).orderBy(*columns[:2]).write
    (
        writer.mode("overwrite")
        .option("sep", " ")
        .option("header", False)
        .option("quote", "")
        .option("compression", "gzip")
        .csv(path)
    )


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read a score file written by :func:`write_scores` with an explicit schema."""
    return spark.read.schema(SCORE_FILE_SCHEMA).option("sep", " ").option("header", False).csv(path)


def write_answers(df: DataFrame, path: str, partition_cols: list[str], answer_col: str = "answer") -> None:
    """One file per partition value, one answer per line in ``session_id`` byte order.

    Each file is sorted by the task that writes it, and that sort spills to disk,
    so a large shard needs time but no more memory. No ids are written.
    """
    (
        df.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "session_id")
        .select(*partition_cols, F.coalesce(F.col(answer_col), F.lit("")).alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .text(path)
    )
