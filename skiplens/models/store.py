"""Saved models: MLlib model folders plus a JSON manifest per model set.

A model set lives in one folder: ``manifest.json`` holds the feature layout,
vocabularies, scaling ranges, parameters and a fingerprint of the inputs it was
trained on; each model sits in its own sub-folder written by MLlib.

A release folder keeps every version of a model set. Versions and promotions are empty
files whose names say all there is to say, so each takes effect in one step on any file
system, and a save that stops midway leaves neither behind.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

MANIFEST = "manifest.json"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through Hadoop's file system, so shared storage works."""
    fs, jpath = _hadoop_fs(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def input_fingerprint(spark: SparkSession, paths: list[str], params: dict) -> str:
    """Hash of the input files' names, sizes and change times and the parameters."""
    parts = [json.dumps(params, sort_keys=True, default=str)]
    for path in sorted(paths):
        fs, jpath = _hadoop_fs(spark, path)
        if fs.exists(jpath):
            summary = fs.getContentSummary(jpath)
            status = fs.getFileStatus(jpath)
            parts.append(f"{path}|{summary.getLength()}|{status.getModificationTime()}")
        else:
            parts.append(f"{path}|missing")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()


def save_manifest(spark: SparkSession, folder: str, manifest: dict) -> None:
    write_text(spark, os.path.join(folder, MANIFEST), json.dumps(manifest, indent=1, sort_keys=True, default=str))


def load_manifest(spark: SparkSession, folder: str) -> dict | None:
    text = read_text(spark, os.path.join(folder, MANIFEST))
    return json.loads(text) if text else None


def _marks(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Number and text of the marks in ``folder``, lowest number first."""
    fs, jpath = _hadoop_fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return sorted((int(number), text) for number, _, text in (name.partition("-") for name in names))


def _add_mark(spark: SparkSession, folder: str, text: str) -> int:
    number = max((n for n, _ in _marks(spark, folder)), default=0) + 1
    fs, jpath = _hadoop_fs(spark, os.path.join(folder, f"{number}-{text}"))
    fs.createNewFile(jpath)
    return number


def save_version(spark: SparkSession, root: str, save: Callable[[str], None], manifest: dict) -> int:
    """Let ``save`` write models to a new folder below ``root`` and return the new version's number.

    The version exists once its models and manifest are complete. It isn't in use before
    :func:`promote`. One run at a time may save versions to the same ``root``.
    """
    name = uuid.uuid4().hex
    folder = os.path.join(root, "models", name)
    save(folder)
    save_manifest(spark, folder, manifest)
    return _add_mark(spark, os.path.join(root, "versions"), name)


def versions(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of every saved version by its number."""
    return {number: os.path.join(root, "models", name) for number, name in _marks(spark, os.path.join(root, "versions"))}


def promote(spark: SparkSession, root: str, version: int) -> None:
    """Put ``version`` into use. Promoting an older one again takes a release back."""
    if version not in versions(spark, root):
        raise ValueError(f"{root} has no version {version}")
    _add_mark(spark, os.path.join(root, "promotions"), str(version))


def promotions(spark: SparkSession, root: str) -> list[int]:
    """Versions in the order in which they were put into use; the last one is current."""
    return [int(version) for _, version in _marks(spark, os.path.join(root, "promotions"))]
