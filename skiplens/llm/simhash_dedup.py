"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's 64-bit fingerprint is the majority vote of its shingles' hashes, so
documents that share most shingles differ in few bits. Equal fingerprints merge
before anything is compared. Two fingerprints within the distance must agree on
whole blocks of bits; each choice of blocks deals them into shards, and a shard's
fingerprints go into BK-trees, whose children hang at their distance from the
parent, so a search follows only the edges that the radius allows.

A tree has a bounded size and travels whole to the task that searches it. A shard
with more fingerprints gets several trees, and each of its fingerprints is sent to
all of them. A search links a fingerprint to one member of every cluster it meets,
never to each neighbour, so a large group of copies gives as many links as members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skiplens.llm.components import connected_components
from skiplens.llm.storage import stored
from skiplens.llm.words import LOWER, WHITESPACE

SEED = 42
TREE_SIZE = 2048
_LOWER = LOWER.tobytes()
# str.split() would also split at characters beyond ASCII; bytes.split() does not.
_TO_SPACE = bytes(32 if WHITESPACE[b] else b for b in range(256))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    A bit is set if over half the shingles' XXH64 values have it. A text with fewer
    words is one shingle; a null or blank text gives 0.
    """
    words = text.encode().translate(_LOWER).translate(_TO_SPACE).split() if text else []
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    join, digest = b" ".join, xxhash.xxh64_intdigest
    votes, count = np.zeros(64, np.int64), 0
    hashes = np.fromiter((digest(join(run), SEED) for run in runs), ">u8")
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        votes += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        count += len(part)
    return int(np.packbits(votes * 2 > count).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` of every document."""
    rows = docs.select(id_col, text_col)
    schema = T.StructType([rows.schema[id_col], T.StructField("fingerprint", T.LongType())])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            prints = [fingerprint(text.as_py(), shingle) for text in part.column(1)]
            yield pa.record_batch([part.column(0), pa.array(prints, pa.int64())], names=[id_col, "fingerprint"])

    return rows.mapInArrow(batches, schema)


class BKTree:
    """Fingerprints hung at their Hamming distance from the parent."""

    def __init__(self) -> None:
        self.nodes: list[tuple[int, dict[int, int]]] = []

    def add(self, value: int) -> int:
        """Insert a value and return its number."""
        nodes, at = self.nodes, 0
        nodes.append((value, {}))
        while at < len(nodes) - 1:
            parent, children = nodes[at]
            at = children.setdefault((parent ^ value).bit_count(), len(nodes) - 1)
        return len(nodes) - 1

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Numbers of the values that differ from ``value`` in ``radius`` bits or fewer."""
        waiting = [0] if self.nodes else []
        while waiting:
            at = waiting.pop()
            found, children = self.nodes[at]
            distance = (found ^ value).bit_count()
            if distance <= radius:
                yield at
            for edge, child in children.items():
                if distance - radius <= edge <= distance + radius:
                    waiting.append(child)


def shard_links(values: list[int], in_tree: list[bool], radius: int) -> list[tuple[int, int]]:
    """Links that join all values of one shard which a chain of close pairs connects.

    The values marked ``in_tree`` are searched; they are compared with each other too
    only if no others are given, as those pairs belong to the shard that holds them alone.
    """
    tree, parent = BKTree(), list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    alone = all(in_tree)
    numbers = []
    for i in sorted(range(len(values)), key=lambda i: not in_tree[i]):
        value = values[i] & 0xFFFFFFFFFFFFFFFF
        if alone or not in_tree[i]:
            for found in tree.within(value, radius):
                parent[root(numbers[found])] = root(i)
        if in_tree[i]:
            tree.add(value)
            numbers.append(i)
    return [(values[i], values[r]) for i in range(len(values)) if (r := root(i)) != i]


def _shards(distance: int) -> list[list[tuple[int, int]]]:
    """Choices of bit blocks (offset, width) on which close fingerprints must agree.

    With two more blocks than the distance, at least two hold no differing bit.
    """
    edges = [round(64 * i / (distance + 2)) for i in range(distance + 3)]
    return [list(pair) for pair in combinations([(a, b - a) for a, b in zip(edges, edges[1:])], 2)]


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Search shard by shard; the rows of a shard follow each other."""
    rest = None
    for batch in _with_end(batches):
        if batch is None:
            ready = rest
        else:
            rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            keys = np.stack([rows.column(n).to_numpy() for n in ("shard", "tree", "other")])
            last = np.flatnonzero((keys != keys[:, -1:]).any(axis=0))
            cut = int(last[-1]) + 1 if len(last) else 0
            ready, rest = rows.slice(0, cut), rows.slice(cut)
        if ready is None or not ready.num_rows:
            continue
        keys = np.stack([ready.column(n).to_numpy() for n in ("shard", "tree", "other")])
        edges = np.r_[0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, ready.num_rows]
        values, in_tree = ready.column("fingerprint").to_numpy(), ready.column("in_tree").to_numpy()
        found = []
        for k in np.flatnonzero(np.diff(edges) > 1):
            part = slice(edges[k], edges[k + 1])
            found += shard_links(values[part].tolist(), in_tree[part].tolist(), radius)
        if found:
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    for batch in batches:
        if batch.num_rows:
            yield batch
    yield None


def link_fingerprints(unique: DataFrame, distance: int = 3, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within the distance."""
    bits = lambda offset, width: F.shiftrightunsigned("fingerprint", offset).bitwiseAND((1 << width) - 1)
    keys = [F.xxhash64(F.lit(n), *(bits(*block) for block in blocks)) for n, blocks in enumerate(_shards(distance))]
    members = unique.select("fingerprint", F.explode(F.array(*keys)).alias("shard"))
    trees = members.groupBy("shard").agg(F.ceil(F.count("*") / tree_size).alias("trees")).filter("trees > 1")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("trees"))
    to = F.transform(F.sequence(F.lit(0), F.col("trees") - 1), lambda t: F.struct(F.least(t, "own").alias("tree"), F.greatest(t, "own").alias("other")))
    sent = (
        members.join(trees, "shard", "left").withColumn("trees", F.coalesce("trees", F.lit(1))).withColumn("own", own)
        .select("fingerprint", "shard", "own", F.explode(to).alias("to"))
        .select("shard", "to.tree", "to.other", "fingerprint", (F.col("own") == F.col("to.tree")).alias("in_tree"))
    )
    placed = sent.repartition("shard", "tree", "other").sortWithinPartitions("shard", "tree", "other")
    return placed.mapInArrow(lambda batches: _links(batches, distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints a chain of close pairs connects.

    Returns ``id_col``, ``fingerprint`` (signed 64-bit) and ``component_id``, the
    smallest id in the group, for every row of ``docs``; other columns play no part.
    Null and blank texts share the fingerprint 0 and link like any other. Repeated rows
    stay and share their group. A null id is never the smallest unless the group has no
    other. An empty table gives an empty result.
    """
    prints = stored(with_fingerprints(docs, shingle, id_col, text_col))
    unique = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")))
    roots = connected_components(link_fingerprints(unique, distance)).withColumnRenamed("node", "fingerprint")
    grouped = unique.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    # Written before the join, so that the copies of one fingerprint can be split over tasks.
    groups = stored(grouped.join(smallest, "root").select("fingerprint", "component_id"))
    return prints.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")


def fingerprint_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near copies."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicates(docs).select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
