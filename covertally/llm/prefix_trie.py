"""The prefix trie of conversations: which beginnings they share, and what sharing them would save.

A node is a distinct sequence of first turns (role and text); its members are the
conversations that begin with it. Conversations are sorted by their turns and cut
into ranges, one a task. There, turn ids fill padded matrices, some columns at a
time. The matrices are sorted, and a mask of changes between neighbouring rows,
accumulated with OR along each row, tells how many turns a conversation shares
with the one before it. That number marks where nodes of every depth start, and
all nodes are summed up at once between the starts.

Only nodes on the border of two ranges lie in several. Every quantity is a sum
over rows, so their parts are added up afterwards, in the order of the ranges.

Turns are ordered by number, null first, equal numbers by a hash of role and text.
A null role or text counts as empty; rows without conversation id take no part.
Turns are compared by 128 bits of hashes. A conversation takes 24 bytes a turn in
one row, which sets a limit of about 80 million turns for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covertally.llm.spark_io import checkpointed, small_or_shuffled, stored

#: Turns in one range, on average.
RANGE = 500_000
#: Cells of a padded matrix.
CELLS = 1 << 20
NO_ENDS = hashlib.sha256().hexdigest()

_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, node binary, parent binary, part long, ends binary")
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, as two hashes and a number of bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).cast("long").alias("turn"),
                    F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), text, role).alias("two"),
                    F.octet_length(text).cast("long").alias("bytes"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    return ordered.select("conv_id", F.transform("rows", lambda r: F.struct(r["one"], r["two"], r["bytes"])).alias("turns"))


def turn_ids(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Numbers from 1 in the order of the two hashes, equal for equal turns."""
    order = np.lexsort((two, one))
    change = np.ones(len(order), dtype=np.int64)
    change[1:] = (one[order[1:]] != one[order[:-1]]) | (two[order[1:]] != two[order[:-1]])
    ids = np.empty(len(order), dtype=np.int64)
    ids[order] = np.cumsum(change)
    return ids


def _matrix(ids: np.ndarray, first: np.ndarray, size: np.ndarray, start: int, width: int) -> np.ndarray:
    """Turn ids of some conversations from turn `start` on, filled with zeros."""
    column = start + np.arange(width)
    at = np.minimum(first[:, None] + column, max(len(ids) - 1, 0))
    return np.where(column < size[:, None], ids[at] if len(ids) else 0, 0)


def sort_rows(ids: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the conversations by their turns, and how many turns each shares with the one before it.

    Equal conversations stay in the order given. The first one shares -1.
    """
    order, shared = np.arange(len(first)), np.zeros(len(first), dtype=np.int64)
    group, at, start = np.zeros(len(first), dtype=np.int64), np.arange(len(first)), 0
    while len(at):
        width = max(1, min(CELLS // len(at), int(size[order[at]].max()) - start))
        rows = order[at]
        cells = _matrix(ids, first[rows], size[rows], start, width)
        # Rows stay within the places of their group.
        new = np.lexsort((*cells.T[::-1], group))
        order[at], cells = rows[new], cells[new]
        changed = np.zeros(cells.shape, dtype=bool)
        changed[1:] = cells[1:] != cells[:-1]
        changed = np.logical_or.accumulate(changed, axis=1)
        inside = np.zeros(len(at), dtype=bool)
        inside[1:] = group[1:] == group[:-1]
        shared[at[inside]] = start + (~changed[inside]).sum(axis=1)
        same = inside & ~changed[:, -1]
        group = np.cumsum(~same)
        open_ = (same | np.append(same[1:], False)) & (cells[:, -1] != 0)
        at, group, start = at[open_], group[open_], start + width
    shared[1:] = np.minimum(shared[1:], np.minimum(size[order[1:]], size[order[:-1]]))
    shared[:1] = -1
    return order, shared


def _keys(turns: np.ndarray, depth: int) -> dict[int, bytes]:
    """A digest for each beginning of 0 to `depth` turns; none for a negative depth."""
    digest, keys = hashlib.sha256(), {}
    for size in range(depth + 1):
        if size:
            digest.update(turns[size - 1, :2].tobytes())
        keys[size] = digest.digest()
    return keys


def _ends(conversation: np.ndarray, size: np.ndarray, shared: np.ndarray) -> dict[int, bytes]:
    """Ids of the conversations without difference, comma-joined, by their first row."""
    first = np.flatnonzero((shared < size) | (np.append(-1, size[:-1]) < size)).tolist()
    return {a: ",".join(map(str, conversation[a:b].tolist())).encode() for a, b in pairwise([*first, len(size)])}


def _nodes(part: int, conversation: np.ndarray, offsets: np.ndarray, turns: np.ndarray, before: int, after: int) -> Iterator[pa.RecordBatch]:
    """All nodes of one range; `before` and `after` are the turns shared with its neighbours (-1 without one)."""
    order = np.argsort(conversation, kind="stable")
    first, size = offsets[:-1][order], np.diff(offsets)[order]
    new, local = sort_rows(turn_ids(turns[:, 0], turns[:, 1]), first, size)
    conversation, first, size = conversation[order][new], first[new], size[new]
    ends = _ends(conversation, size, local)
    left, right = _keys(turns[first[0] :], before), _keys(turns[first[-1] :], after)
    shared = np.append(before, local[1:])
    is_leaf = (np.append(shared[1:], after) < size).astype(np.int64)
    total = np.append(0, np.cumsum(turns[:, 2]))
    spared = total[first + np.maximum(shared, 0)]
    rows, start, base, owner = np.arange(len(size)), 0, 0, np.full(len(size), -1)
    names, border = np.empty(0, dtype=np.int64), {}
    while len(rows := rows[size[rows] >= start]):
        width = max(1, min(CELLS // len(rows), int(size[rows].max()) + 1 - start))
        line, at = np.nonzero(size[rows] >= start + np.arange(width)[:, None])
        depth, row = line + start, rows[at]
        begins = local[row] < depth
        begins[1:] |= line[1:] != line[:-1]
        begins[:1] = True
        cut = np.flatnonzero(begins)
        # Number of the node that holds each conversation at each depth, after that of the depth before.
        node = np.full((width + 1, len(rows)), -1)
        node[0] = owner[rows]
        node[line + 1, at] = base + np.cumsum(begins) - 1
        above, depths, head = node[line[cut], at[cut]], depth[cut], row[cut]
        least = np.minimum.reduceat(conversation[row], cut)
        old, names = base - len(names), np.append(names, least)
        again = np.maximum(spared[row] - total[first[row] + np.maximum(depth - 1, 0)], 0) * (shared[row] >= depth)
        sums = [np.diff(np.append(cut, len(row))),
                np.add.reduceat(((size[row] > depth) & (shared[row] <= depth)).astype(np.int64), cut),
                np.add.reduceat(is_leaf[row], cut), np.add.reduceat(again, cut)]
        for keys, side in ((left, 0), (right, -1)):
            border |= {int(node[d - start + 1, side]): keys[d] for d in range(start, start + width) if d in keys}
        key, parent, digest, piece = [None] * len(cut), [None] * len(cut), [NO_ENDS] * len(cut), [None] * len(cut)
        for number in border:
            if number >= base:
                key[number - base] = border[number]
        known = above >= 0
        for i in np.flatnonzero(np.isin(above, [*border])).tolist():
            parent[i], known[i] = border[int(above[i])], False
        for i in np.flatnonzero(size[head] == depths).tolist():
            if key[i] is None:
                digest[i] = hashlib.sha256(ends[int(head[i])]).hexdigest()
            else:
                piece[i] = ends[int(head[i])]
        columns = [pa.array(least), pa.array(depths), pa.array(names[np.maximum(above - old, 0)], mask=~known), *map(pa.array, sums),
                   pa.array(digest), pa.array(key, pa.binary()), pa.array(parent, pa.binary()), pa.array(np.full(len(cut), part)),
                   pa.array(piece, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _NODE.split(", ")])
        owner[rows] = node[-1]
        border = {n: k for n, k in border.items() if n in (node[-1, 0], node[-1, -1])}
        names, base, start = least, base + len(cut), start + width


def _range_nodes(borders: dict[int, tuple[int, int]]):
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        turns = rows.column("turns").combine_chunks()
        flat = turns.flatten()
        values = np.stack([np.asarray(flat.field(k)) for k in range(3)], axis=1).astype(np.int64).reshape(-1, 3)
        offsets = turns.offsets.to_numpy().astype(np.int64)
        part = rows.column("part")[0].as_py()
        yield from _nodes(part, rows.column("conv_id").to_numpy(), offsets - offsets[0], values, *borders[part])

    return nodes


def _same_turns(a: list, b: list) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _borders(ranges: DataFrame) -> dict[int, tuple[int, int]]:
    """Turns that each range's first and last conversations share with the neighbours; only these few are read."""
    edges = ranges.groupBy("part").agg(F.min(F.struct("turns", "conv_id"))["turns"].alias("first"),
                                       F.max(F.struct("turns", "conv_id"))["turns"].alias("last")).orderBy("part").collect()
    shared = [-1, *(_same_turns(a["last"], b["first"]) for a, b in pairwise(edges)), -1]
    return {row["part"]: (shared[i], shared[i + 1]) for i, row in enumerate(edges)}


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each node, which follow each other in the order of the ranges."""
    names = [c.split()[0] for c in _NODE.split(", ")]
    last, digest = None, None

    def batch(row: dict) -> pa.RecordBatch:
        row = row | {"ends_sha256": digest.hexdigest(), "ends": None}
        return pa.RecordBatch.from_arrays([pa.array([row[n]], t) for n, t in zip(names, types, strict=True)], names)

    types: list[pa.DataType] = []
    for rows in batches:
        types = rows.schema.types
        for row in rows.to_pylist():
            if last is None or row["node"] != last["node"]:
                if last is not None:
                    yield batch(last)
                last, digest, begun = row, hashlib.sha256(), False
            else:
                last |= {n: last[n] + row[n] for n in _SUMS} | {"conv_id": min(last["conv_id"], row["conv_id"])}
            if row["ends"] is not None:
                digest.update(b"," * begun + row["ends"])
                begun = True
    if last is not None:
        yield batch(last)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, per_range: int = RANGE) -> DataFrame:
    """One row per node of the trie, for rows of (conv_id, turn, role, text).

    `conversations` (conv_id) adds those without any turn. A node is named by its
    smallest member and its depth. saved_tokens sums, over the node and all below
    it, the bytes of the last text once for every member but one; ends_sha256 is
    of the ids of the conversations that end there, in order, joined by commas.
    Without conversations there is no node.
    """
    found = stored(sequences(turns, conversations))
    n_turns = found.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranges = found.repartitionByRange(1 + n_turns // per_range, "turns", "conv_id")
    ranges = checkpointed(ranges.select(F.spark_partition_id().cast("long").alias("part"), "conv_id", "turns"))
    nodes = stored(ranges.mapInArrow(_range_nodes(_borders(ranges)), _NODE))
    split = nodes.where("node is not null").repartition("node").sortWithinPartitions("node", "part")
    split = checkpointed(split.mapInArrow(_join_parts, _NODE))
    rows = nodes.where("node is null").unionByName(split)
    names = small_or_shuffled(split.select(F.col("node").alias("parent"), F.col("conv_id").alias("name")))
    below = rows.where("parent is not null").join(names, "parent").withColumn("parent_conv_id", F.col("name"))
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    return rows.where("parent is null").select(*columns).unionByName(below.select(*columns))
