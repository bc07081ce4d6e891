"""The trie of conversations by their turns: who shares a beginning with whom, and for how long.

Conversations are sorted by their turns, each turn standing as a 128-bit digest, so all
that share a beginning follow each other. What neighbours have in common, the longest
common prefix, is kept in a sparse table, which gives the minimum of any range at once.
With it each prefix finds its left and its right end by a binary search of its own, and
sums over a subtree are differences of running totals between these ends.

The sorted row is cut into blocks of a set number of conversations. Each block knows its
outer neighbours and settles the prefixes that end inside it; parts of those that reach
further, a few a block, are added up by the prefix's digest.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiplens.llm.storage import stored
from skiplens.operators.ordering import numbered_within

BLOCK_ROWS = 1 << 14
_TURN_BYTES = 16
_PARTS = (
    "depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_bytes long, prefix binary, parent_prefix binary, block long, ended array<long>"
)


class Trie(NamedTuple):
    """``nodes`` holds one row for each prefix, ``ends`` the conversations that stop there."""

    nodes: DataFrame
    ends: DataFrame


class MinimumTable:
    """The minimum of any range of numbers, from those of ranges whose width is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels, width = [values], 1
        while 2 * width <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum of ``values[first:last + 1]`` for each pair."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return found

    def left_end(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first place from which all values up to ``at`` are ``least`` or more, less one."""
        at = at.copy()
        for k, mins in reversed(list(enumerate(self.levels))):
            begin = at - (1 << k) + 1
            at -= ((begin >= 0) & (mins[np.clip(begin, 0, len(mins) - 1)] >= least)).astype(at.dtype) << k
        return at

    def right_end(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last place up to which all values after ``at`` are ``least`` or more."""
        at = at.copy()
        for k, mins in reversed(list(enumerate(self.levels))):
            at += ((at + 1 < len(mins)) & (mins[np.minimum(at + 1, len(mins) - 1)] >= least)).astype(at.dtype) << k
        return at


def _shared_turns(turns: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many turns each conversation has in common with the one before; -1 for the first."""
    sizes = np.diff(first)
    common = np.minimum(sizes[1:], sizes[:-1])
    pair = np.repeat(np.arange(len(common)), common)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(common) - common, common)
    unlike = (turns[first[:-1][pair] + place] != turns[first[1:][pair] + place]).any(axis=1)
    shared = common.copy()
    np.minimum.at(shared, pair[unlike], place[unlike])
    return np.r_[-1, shared]


def _prefix_digests(turns: np.ndarray, most: int) -> list[bytes]:
    """Digests of the first 0 to ``most`` turns of a conversation."""
    state = hashlib.blake2b(digest_size=_TURN_BYTES)
    found = [state.digest()]
    for turn in turns[:most]:
        state.update(turn.tobytes())
        found.append(state.digest())
    return found


def _block_nodes(rows: pa.Table, block_rows: int) -> pa.Table:
    """All prefixes of one block's conversations, counted over this block."""
    rows = rows.sort_by("place").combine_chunks()
    block, place = rows.column("block")[0].as_py(), rows.column("place").to_numpy()
    keys = rows.column("key").to_pylist()
    turns = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    first = np.r_[0, np.cumsum([len(key) // _TURN_BYTES for key in keys], dtype=np.int64)]
    shared = np.r_[_shared_turns(turns, first), -1]
    own = np.flatnonzero((place - 1) // block_rows == block)
    before, after = shared[own[0]], shared[own[-1] + 1]
    lo, n = own[0], len(own)
    first, shared = first[lo : lo + n + 1], shared[lo : lo + n].copy()
    ids, length = rows.column("conv_id").to_numpy()[own], np.diff(first)
    so_far = np.r_[0, np.cumsum(np.concatenate([np.asarray(x, np.int64) for x in rows.column("sizes").to_pylist()] or [np.zeros(0, np.int64)]))]

    # Each conversation brings the prefixes that the one before it doesn't share.
    shared[0] = -1
    brought = length - shared
    begin = np.cumsum(brought) - brought
    row = np.repeat(np.arange(n), brought)
    depth = np.arange(len(row)) - begin[row] + shared[row] + 1
    lows, smallest = MinimumTable(shared), MinimumTable(ids)
    left, right = lows.left_end(row, depth), lows.right_end(row, depth)

    def node(at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The number of the prefix of this depth that holds a conversation."""
        at = lows.left_end(at, depth)
        return begin[at] + depth - shared[at] - 1

    parent = np.where(depth > 0, node(row, np.maximum(depth - 1, 0)), -1)
    new = (row > 0) | (depth > before)
    texts = so_far[first[1:]] - so_far[first[:-1]]
    above = so_far[first[row] + np.maximum(depth - 1, 0)] - so_far[first[row]]
    known = np.r_[max(before, 0), np.maximum(shared[1:], 0)]
    fresh = texts - (so_far[first[:-1] + known] - so_far[first[:-1]])
    total, total_fresh = np.r_[0, np.cumsum(texts)], np.r_[0, np.cumsum(fresh)]
    n_convs = right - left + 1
    in_all = total[right + 1] - total[left] - n_convs * above
    once = total_fresh[right + 1] - total_fresh[left + 1] + np.where(new, texts[row] - above, fresh[row])
    # A prefix is a leaf if the conversation after its last one doesn't go on from it.
    leaf = np.r_[0, np.cumsum(np.r_[shared[1:], after] < length)]
    ended = np.bincount(node(np.arange(n), length), minlength=len(row))

    open_ = ((left == 0) & (depth <= before)) | ((right == n - 1) & (depth <= after))
    most = max(before, after, 0)
    ends = [_prefix_digests(turns[a:b], most) for a, b in ((first[0], first[1]), (first[-2], first[-1]))]
    prefix = np.full(len(row), None, object)
    for i in np.flatnonzero(open_):
        prefix[i] = ends[0 if left[i] == 0 else 1][depth[i]]
    return pa.table({
        "depth": pa.array(depth, pa.int32()),
        "conv_id": smallest.of(left, right),
        "parent_conv_id": pa.array(smallest.of(left, right)[parent], mask=(parent < 0) | open_[parent]),
        "n_convs": n_convs,
        "n_children": np.bincount(parent[new & (parent >= 0)], minlength=len(row)),
        "n_leaves": leaf[right + 1] - leaf[left],
        "saved_bytes": in_all - once,
        "prefix": pa.array(prefix, pa.binary()),
        "parent_prefix": pa.array(np.where(parent >= 0, prefix[parent], None), pa.binary()),
        "block": np.full(len(row), block),
        "ended": pa.ListArray.from_arrays(np.r_[0, np.cumsum(ended)].astype(np.int32), ids),
    })


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, its turns' digests in a row (``key``) and their texts' bytes (``sizes``)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("said"))
    if conversations is not None:
        ids = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    said = F.sort_array(F.collect_list("said"))
    return rows.groupBy("conv_id").agg(said.alias("said")).select(
        "conv_id", F.unhex(F.array_join("said.digest", "")).alias("key"), F.col("said.size").alias("sizes")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> Trie:
    """Every distinct beginning of the conversations, as a node below the one a turn shorter.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; two turns are equal if role
    and text are. ``conversations`` may list further ``conv_id``s, which count even without
    turns.

    ``nodes``: ``conv_id`` (the smallest member) and ``depth`` name a node; ``parent_conv_id``
    belongs to the node one turn up and is null for the root; ``n_convs`` members;
    ``n_children``; ``n_leaves`` below it, itself included; ``saved_bytes``, what storing each
    node's last text once spares in its subtree. ``ends``: ``conv_id``, ``depth``, ``block`` and
    ``ended``, the members without a further turn; ids ascend within and across blocks, and
    one block holds a bounded number.

    Null roles and texts are empty ones, a null ``turn`` comes first, and turns that tie are
    put in a fixed order. Repeated rows are repeated turns. Rows without ``conv_id`` belong
    to no conversation. Other columns play no part. Without any conversation there is no
    node, not even a root. One conversation's digests must fit in a task's memory, its texts needn't.
    """
    keys = conversation_keys(turns, conversations).withColumn("all", F.lit(0))
    placed = numbered_within(keys, "all", ["key", "conv_id"], "place").drop("all")
    block, within = F.floor((F.col("place") - 1) / block_rows), (F.col("place") - 1) % block_rows
    # The first and the last conversation of a block are shown to its neighbour, too.
    beside = F.array(block, F.when(within == 0, block - 1), F.when(within == block_rows - 1, block + 1))
    sent = placed.select("*", F.explode(F.array_compact(beside)).alias("block"))
    counted = sent.groupBy("block").applyInArrow(_counter(block_rows), _PARTS)
    parts = stored(counted)

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    wide = stored(parts.filter("prefix is not null").groupBy("prefix", "depth", "parent_prefix").agg(F.min("conv_id").alias("conv_id"), *sums))
    above = wide.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("wide_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    inner = parts.filter("prefix is null").join(above, "parent_prefix", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "wide_parent"))
    outer = wide.join(above.withColumnRenamed("wide_parent", "parent_conv_id"), "parent_prefix", "left")
    ended = parts.filter("size(ended) > 0")
    named = ended.filter("prefix is not null").drop("conv_id").join(wide.select("prefix", "conv_id"), "prefix")
    pieces = ["conv_id", "depth", "block", "ended"]
    return Trie(
        inner.select(columns).unionByName(outer.select(columns)),
        ended.filter("prefix is null").select(pieces).unionByName(named.select(pieces)),
    )


def _counter(block_rows: int):
    def count(rows: pa.Table) -> pa.Table:
        # A block beyond the last conversation holds only what its neighbour showed it.
        own = (rows.column("place").to_numpy() - 1) // block_rows == rows.column("block").to_numpy()
        return _block_nodes(rows, block_rows) if own.any() else _EMPTY

    return count


_EMPTY = pa.table({
    "depth": pa.array([], pa.int32()),
    **{n: pa.array([], pa.int64()) for n in ("conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")},
    **{n: pa.array([], pa.binary()) for n in ("prefix", "parent_prefix")},
    "block": pa.array([], pa.int64()),
    "ended": pa.array([], pa.list_(pa.int64())),
})
