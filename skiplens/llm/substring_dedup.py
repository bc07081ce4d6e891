"""Remove passages that an earlier document, or the same one further up, already holds.

Fixed-block anchors find them. Every document is cut into reference blocks of half
a window, which don't overlap, and all its rolling runs of that length probe the
blocks of the whole corpus: any repeated window holds one whole reference block of
its other occurrence. Only windows around such hits are compared over their full
width, and the ones that touch or overlap join into maximal exact repeats.

Documents travel dealt into chunks by their id. A chunk sends each distinct hash once,
however often it holds the run, so a passage in a third of all documents gives its bucket
one entry a chunk. Hashes travel packed, a chunk's share of a bucket in one row, and
answers return as one bit for each hash in the order in which it was sent. No pair of
occurrences is ever built.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skiplens.llm.storage import parts_for
from skiplens.llm.words import Words, run_hashes, slices, split_words

CHUNK_BYTES = 8 << 20
RESULTS = ["n_words", "n_removed", "kept_text"]
_CHUNK, _PACKED, _BITS = "__chunk", "__chunk int, bucket int, hashes binary, docs binary", "__chunk int, bucket int, step int, bits binary"


class _Runs:
    """Runs of words with equal ones put together, so that a chunk sends each text once.

    ``begin`` holds their first words by hash and place. Those of the run ``hashes[i]`` are
    ``edges[i]`` to ``edges[i + 1]``, and bucket ``b`` gets the runs ``dealt[b]`` to ``dealt[b + 1]``.
    """

    def __init__(self, begin: np.ndarray, hashes: np.ndarray, buckets: int):
        order = np.argsort(hashes, kind="stable")
        self.begin, hashes = begin[order], hashes[order]
        self.edges = np.r_[np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0), len(hashes)]
        self.hashes = hashes[self.edges[:-1]]
        bucket = (self.hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        self.dealt = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))

    def marked(self, answers: dict[int, bytes]) -> np.ndarray:
        """A flag for each of ``hashes``, from the bits that the buckets returned."""
        flags = np.zeros(len(self.hashes), bool)
        for bucket, bits in answers.items():
            mine = flags[self.dealt[bucket] : self.dealt[bucket + 1]]
            mine[:] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(mine))
        return flags


class _Chunk:
    """The documents of one chunk in order, with the hashes of all their words."""

    def __init__(self, docs: pa.Table, id_col: str, text_col: str, window: int, buckets: int):
        self.number = docs.column(_CHUNK)[0].as_py()
        self.docs = docs.take(pc.sort_indices(docs, [(id_col, "ascending"), (text_col, "ascending")], null_placement="at_start"))
        self.text_col, self.window, self.block, self.buckets = text_col, window, window // 2, buckets
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for part in self.parts():
            words = split_words(part.column(text_col))
            hashes.append(words.hashes())
            counts.append(np.diff(words.first))
        self.hashes, first = np.concatenate(hashes), np.cumsum(np.concatenate(counts))
        self.words = Words(np.zeros(0, np.uint8), first, self.hashes, self.hashes, first)
        ids = self.docs.column(id_col).cast(pa.int64()).fill_null(np.iinfo(np.int64).min)
        self.ids = ids.to_numpy()

    def parts(self) -> Iterator[pa.RecordBatch]:
        for batch in self.docs.combine_chunks().to_batches():
            yield from slices(batch, self.text_col)

    def blocks(self) -> _Runs:
        return _Runs(*self.words.windows(self.hashes, self.block), self.buckets)

    def windows(self, anchored: dict[int, bytes]) -> _Runs:
        """The windows that hold a run which hit a reference block."""
        blocks = self.blocks()
        hit = np.zeros(len(self.hashes) + self.block + 1, np.int64)
        hit[blocks.begin[np.repeat(blocks.marked(anchored), np.diff(blocks.edges))] + 1] = 1
        hits = np.cumsum(hit)
        last = np.repeat(self.words.first[1:], np.diff(self.words.first))
        at = np.arange(len(self.hashes))
        begin = np.flatnonzero((hits[at + self.block] > hits[at]) & (at + self.window <= last))
        return _Runs(begin, run_hashes(self.hashes, begin, begin + self.window), self.buckets)

    def rows(self, runs: _Runs, packed: Callable[[slice], tuple[bytes, bytes | None]]) -> pa.Table:
        """One row for each bucket that holds runs of this chunk."""
        rows = [(self.number, bucket, *packed(slice(a, b))) for bucket, (a, b) in enumerate(zip(runs.dealt[:-1], runs.dealt[1:])) if a < b]
        columns = list(zip(*rows)) or [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=[_CHUNK, "bucket", "hashes", "docs"])


def _answers(rows: pa.Table, step: int, flags: np.ndarray, sizes: np.ndarray) -> pa.Table:
    """One bit for each hash of each row, in the order in which the row holds them."""
    bits = [np.packbits(x).tobytes() for x in np.split(flags, np.cumsum(sizes)[:-1])]
    return pa.table({_CHUNK: rows.column(_CHUNK), "bucket": rows.column("bucket"), "step": pa.array([step] * len(bits), pa.int32()), "bits": pa.array(bits, pa.binary())})


def _find_anchors(rows: pa.Table) -> pa.Table:
    """Mark runs that a reference block elsewhere equals, and those blocks themselves.

    The two lowest bits of a sent hash tell whether the run is a reference block
    somewhere in its chunk, and whether the chunk holds it more than once.
    """
    sent = [np.frombuffer(x, np.uint32) for x in rows.column("hashes").to_pylist()]
    runs = np.concatenate(sent)
    order = np.argsort(runs, kind="stable")
    runs = runs[order]
    first = np.flatnonzero(np.r_[True, (runs[1:] >> 2) != (runs[:-1] >> 2)])
    sizes = np.diff(np.r_[first, len(runs)])
    marks = np.bitwise_or.reduceat(runs & 3, first)
    hit = (marks & 1 == 1) & ((sizes > 1) | (marks & 2 == 2))
    flags = np.zeros(len(runs), bool)
    flags[order] = np.repeat(hit, sizes)
    return _answers(rows, 0, flags, np.array([len(x) for x in sent]))


def _find_repeats(rows: pa.Table) -> pa.Table:
    """Mark the windows of every chunk but the one with the smallest id that holds them."""
    sent = [np.cumsum(_from_planes(x)) for x in rows.column("hashes").to_pylist()]
    hashes = np.concatenate(sent)
    docs = np.concatenate([_from_planes(x) for x in rows.column("docs").to_pylist()])
    order = np.lexsort((docs, hashes))
    flags = np.zeros(len(hashes), bool)
    flags[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return _answers(rows, 1, flags, np.array([len(x) for x in sent]))


def _to_planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: the equal upper bytes of small numbers compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64)[:, 0]


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Cut every word that lies in a run of ``window`` words which also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same one;
    all runs are judged on the texts as given. Words are what white space parts.

    Returns the columns of ``docs`` with ``n_words``, ``n_removed`` and ``kept_text``,
    the kept words joined by single spaces; columns of these names are replaced.
    A null or blank text has no words and an empty ``kept_text``. A null id counts as
    the smallest. Of rows that share an id, those with the smaller text come first, so
    a repeated row loses its text to the first copy. Texts shorter than a window stay
    whole. An empty table gives an empty result. Runs are compared by 64-bit hashes.
    """
    if window < 2:
        raise ValueError("a window needs two words at least")
    docs = docs.drop(*RESULTS, _CHUNK)
    chunks = parts_for(docs, text_col, chunk_bytes)
    dealt = docs.withColumn(_CHUNK, F.pmod(F.xxhash64(id_col), F.lit(chunks)).cast("int"))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
    names = docs.columns

    def chunk(table: pa.Table) -> _Chunk:
        return _Chunk(table, id_col, text_col, window, chunks)

    def send_blocks(table: pa.Table) -> pa.Table:
        c = chunk(table)
        runs = c.blocks()
        if not len(runs.hashes):
            return c.rows(runs, lambda i: (b"", None))
        reference = (runs.begin - np.repeat(c.words.first[:-1], np.diff(c.words.first))[runs.begin]) % c.block == 0
        marks = np.logical_or.reduceat(reference, runs.edges[:-1]) + np.uint32(2) * (np.diff(runs.edges) > 1)
        short = (runs.hashes.astype(np.uint32) & np.uint32(0xFFFFFFFC)) | marks.astype(np.uint32)
        return c.rows(runs, lambda i: (short[i].tobytes(), None))

    def bits_of(answers: pa.Table, step: int) -> dict[int, bytes]:
        return {b: x for b, s, x in zip(*(answers.column(n).to_pylist() for n in ("bucket", "step", "bits"))) if s == step}

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({n: pa.array([], t) for n, t in ((_CHUNK, pa.int32()), ("bucket", pa.int32()), ("hashes", pa.binary()), ("docs", pa.binary()))})
        c = chunk(table)
        runs = c.windows(bits_of(answers, 0))
        # The documents are in order, so the first place of a window has the chunk's smallest id.
        docs_of = c.ids[c.words.owner()[runs.begin[runs.edges[:-1]]]]
        return c.rows(runs, lambda i: (_to_planes(np.diff(runs.hashes[i], prepend=np.uint64(0))), _to_planes(docs_of[i])))

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({f.name: pa.array([], table.schema.field(f.name).type if f.name in names else pa.int64() if f.name != "kept_text" else pa.string()) for f in schema})
        c = chunk(table)
        runs = c.windows(bits_of(answers, 0))
        repeated = np.ones(len(runs.begin), bool)
        repeated[runs.edges[:-1]] = runs.marked(bits_of(answers, 1))
        begin = runs.begin[repeated]
        edge = np.bincount(begin, minlength=len(c.hashes) + 1) - np.bincount(begin + window, minlength=len(c.hashes) + 1)
        kept = np.cumsum(edge[:-1]) == 0
        texts, done = [], 0
        for part in c.parts():
            words = split_words(part.column(text_col))
            mine = kept[done : done + len(words.starts)]
            done += len(words.starts)
            texts += _joined(words, mine)
        totals = np.diff(np.r_[0, np.cumsum(kept)][c.words.first])
        counts = np.diff(c.words.first)
        out = c.docs.select(names)
        return pa.table([*out.columns, pa.array(counts), pa.array(counts - totals), pa.array(texts, pa.string())], names=[*names, *RESULTS])

    def grouped(df: DataFrame, key: str = _CHUNK):
        return df.groupBy(key)

    anchors = grouped(grouped(dealt).applyInArrow(send_blocks, _PACKED), "bucket").applyInArrow(_find_anchors, _BITS)
    windows = grouped(dealt).cogroup(grouped(anchors)).applyInArrow(send_windows, _PACKED)
    repeats = grouped(windows, "bucket").applyInArrow(_find_repeats, _BITS)
    return grouped(dealt).cogroup(grouped(anchors.unionByName(repeats))).applyInArrow(cut, schema)


def _joined(words: Words, kept: np.ndarray) -> list[str]:
    """The kept words of each text, joined by single spaces."""
    sizes = np.where(kept, words.ends - words.starts + 1, 0)
    begin = np.cumsum(sizes) - sizes
    # Copy each kept word and the byte after it, then make that byte a space.
    source = np.arange(int(sizes.sum())) + np.repeat((words.starts - begin)[kept], sizes[kept])
    data = np.append(words.data, np.uint8(32))[source]
    data[(begin + sizes - 1)[kept]] = 32
    edges = np.r_[0, np.cumsum(sizes)][words.first]
    whole = data.tobytes()
    return [whole[a : max(a, b - 1)].decode("utf-8") for a, b in zip(edges[:-1], edges[1:])]


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its word counts and the digest of the words it keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
