"""Write pages as WARC records, read archives back, and order their captures.

Equal payloads are stored once: the capture with the largest id holds the response and
the others are revisit records that refer to it. A record's text and its separator are
what a text writer makes of one row, so the archives are written by Spark's own writer,
to any storage that it reaches, compressed as a whole.

The capture index is an external merge. Every archive gives a run of entries sorted by
address key and time; ranges of the key go to tasks, and each merges its share of all runs
with a loser tree. The files, read in order, hold every address's history in order of time.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiplens.llm.storage import stored
from skiplens.session import shared_dir

LEAST_SHARED_BYTES = 1000
RECORDS_PER_FILE = 4000
_NEWLINE = "\r\n"
_ENTRIES = "url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, record int"


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", time_col: str = "captured_at", least_bytes: int = LEAST_SHARED_BYTES) -> None:
    """Write one record for each row of ``pages`` below ``path``, a new folder.

    Payloads are text in UTF-8; a null one is empty. Of rows with equal payloads of
    ``least_bytes`` or more, the largest id is a response and the rest revisit it. Rows
    that repeat an id are further captures of the same page; those of a response's id are
    responses too. A null id is written as an empty one and never revisits. Line breaks in
    an address are escaped. An empty table writes an archive without records.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.regexp_replace(F.regexp_replace(url_col, "\r", "%0D"), "\n", "%0A").alias("url"),
        F.coalesce(payload_col, F.lit("")).alias("payload"), F.date_format(time_col, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("at"),
    ).withColumn("digest", F.sha1("payload")).withColumn("bytes", F.octet_length("payload"))
    # Only digests that repeat need a partner; they are stored so that a frequent one can be split.
    first = stored(rows.filter(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("id").alias("holder"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left").withColumn("revisit", F.coalesce(F.col("id") != F.col("holder"), F.lit(False)))

    record_id = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    reply = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(F.col("revisit"), reply).otherwise(F.concat(reply, "payload"))
    record = F.concat_ws(
        _NEWLINE,
        F.lit("WARC/1.1"), header("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")), header("WARC-Record-ID", record_id(F.col("id"))),
        header("WARC-Target-URI", F.col("url")), header("WARC-Date", F.col("at")), header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), record_id(F.col("holder")))),
        F.lit("Content-Type: application/http; msgtype=response"), header("Content-Length", F.octet_length(block).cast("string")), F.lit(""), block,
    )
    rows.select(record.alias("value")).write.option("lineSep", _NEWLINE * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of one archive, compressed as a whole, by record or not at all."""
    data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8").split(_NEWLINE)
        headers = dict(line.split(": ", 1) for line in lines[1:])
        size = int(headers["Content-Length"])
        yield headers, data[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


def url_key(url: str | None) -> str:
    """An address with its domains reversed, so that pages of a site lie together."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = parts.hostname or ""
    except ValueError:
        return (url or "").lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def _entries(archive: str, content: bytes) -> list[tuple]:
    """The sorted run of one archive's captures."""
    page = lambda name: int(x) if (x := headers.get(name, "")[len("<urn:page:") : -1]) else None
    run = []
    for number, (headers, block) in enumerate(read_records(content)):
        http, payload = block.split(b"\r\n\r\n", 1)
        kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
        size = int(http.rsplit(b"Content-Length: ", 1)[1])
        if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"record {number} of {archive} is damaged")
        url = headers.get("WARC-Target-URI")
        run.append((url_key(url), headers.get("WARC-Date", ""), page("WARC-Record-ID"), url, size, digest, kind, page("WARC-Refers-To"), archive, number))
    return sorted(run, key=_order)


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0, entry[8], entry[9]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison a level for each entry.

    Every inner node keeps the run that lost there; the winner goes on to the top.
    """
    count = len(runs)
    readers = [iter(run) for run in runs]
    heads = [next(reader, None) for reader in readers]
    keys = [_order(head) if head else None for head in heads]
    beats = lambda a, b: keys[b] is None or (keys[a] is not None and keys[a] <= keys[b])
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if count else None
    while best is not None and heads[best] is not None:
        yield heads[best]
        heads[best] = next(readers[best], None)
        keys[best] = _order(heads[best]) if heads[best] else None
        node = (best + count) // 2
        while node:
            if not beats(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures in the archives below ``path``, ordered by address key and time.

    Payloads are checked against the digests in their headers; a damaged record stops
    the job. Revisits report the size and digest of the payload they refer to.
    """
    names = [field.split()[0] for field in _ENTRIES.split(", ")]
    schema = spark.createDataFrame([], _ENTRIES).schema

    def batch(entries: list[tuple]) -> pa.RecordBatch:
        kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}
        types = [kinds[field.split()[1]] for field in _ENTRIES.split(", ")]
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*entries), types)], names=names)

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for archive, content in zip(part.column(0).to_pylist(), part.column(1)):
                if run := _entries(archive, content.as_py()):
                    yield batch(run)

    def merge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for part in parts:
            for entry in zip(*(column.to_pylist() for column in part.columns)):
                runs.setdefault(entry[8], []).append(entry)
        ready = []
        # A shuffle may deliver the pieces of a run in another order; sorting a sorted run is one pass.
        for entry in merge_runs([sorted(run, key=_order) for run in runs.values()]):
            ready.append(entry)
            if len(ready) == 10_000:
                yield batch(ready)
                ready = []
        if ready:
            yield batch(ready)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    runs = stored(files.select("path", "content").mapInArrow(read, schema))
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, schema)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to new archives and list what they hold once read back.

    Pages carry no time of capture, so the order of their ids stands in for it.
    """
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").withColumn("captured_at", F.timestamp_seconds(F.coalesce("page_id", F.lit(0))))
    path = f"{shared_dir(spark)}/archives/{spark.sparkContext.applicationId}-{spark.sql('select uuid()').first()[0]}"
    write_archives(pages, path)
    return capture_index(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
