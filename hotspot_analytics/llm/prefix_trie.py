"""The trie of all beginnings that conversations share, with what sharing them saves.

A node is a distinct sequence of first turns.  Conversations become paths of turn keys and are
sorted, so that those with a common beginning lie side by side.  Runs of sorted paths are *shards*:
each is written as balanced parentheses, where a node is an opening one and its subtree ends at the
closing one.  Range minima over blocks of the running excess find that place, ranks turn it into a
range of nodes, and differences of cumulative arrays give the subtree's sums.

Only the nodes on a shard's first and last path can go on in another shard.  These spines, with
the sums of what hangs off them, are the paths of the next round, until one shard holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.llm.common import attach_groups, materialize, shuffle_partitions

#: Bytes of a turn in a path: a hash of role and text, and the size of the text.
HASH, SIZE = 16, 8
TURN = HASH + SIZE
#: A shard ends with the path that brings it to so many turns.
SHARD_TURNS = 1 << 18
#: Turns that decide which range a path goes to; longer common beginnings share one.
RANGE_TURNS = 64
NO_ID = np.iinfo(np.int64).max

LOADS = ("depth", "ends", "members", "least", "children", "leaves", "saved")
ROUND = ("key string, conv_id long, depth long, parent_conv_id long, parent_key string, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, path binary, loads array<struct<"
         + ",".join(f"{name}:bigint" for name in LOADS) + ">>")
NODE_COLUMNS = ["key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


class Parentheses:
    """Balanced parentheses (true: opening) with the least excess of blocks, of pairs of blocks, and so on."""

    BLOCK = 32

    def __init__(self, opening: np.ndarray) -> None:
        excess = np.cumsum(np.where(opening, 1, -1))
        blocks = 1 << max(int(np.ceil(len(opening) / self.BLOCK)) - 1, 0).bit_length()
        self.excess = np.full(blocks * self.BLOCK, NO_ID)
        self.excess[:len(excess)] = excess
        self.least = [self.excess.reshape(-1, self.BLOCK).min(1)]
        while len(self.least[-1]) > 1:
            self.least.append(self.least[-1].reshape(-1, 2).min(1))
        self.opened = np.r_[0, np.cumsum(opening)]

    def _first_in_block(self, block: np.ndarray, after: np.ndarray, level: np.ndarray) -> np.ndarray:
        """The first place after ``after`` in each block with an excess below ``level``, or -1."""
        places = block[:, None] * self.BLOCK + np.arange(self.BLOCK)
        hit = (self.excess[places] < level[:, None]) & (places > after[:, None])
        return np.where(hit.any(1), block * self.BLOCK + hit.argmax(1), -1)

    def close(self, at: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one."""
        level = self.excess[at]
        found = self._first_in_block(at // self.BLOCK, at, level)
        far = np.flatnonzero(found < 0)
        node, height = at[far] // self.BLOCK, np.zeros(len(far), np.int64)
        climbing = np.ones(len(far), bool)
        for up, least in enumerate(self.least):  # up, until a right neighbour goes low enough
            beside = node[climbing] ^ 1
            low = (node[climbing] & 1 == 0) & (least[np.minimum(beside, len(least) - 1)] < level[far[climbing]])
            places = np.flatnonzero(climbing)
            node[places] = np.where(low, beside, node[climbing] >> 1)
            height[places[low]] = up
            climbing[places[low]] = False
        for down in range(len(self.least) - 1, 0, -1):  # and down to its first block that does
            here = np.flatnonzero(height == down)
            left = node[here] * 2
            node[here] = np.where(self.least[down - 1][left] < level[far[here]], left, left + 1)
            height[here] = down - 1
        found[far] = self._first_in_block(node, np.full(len(far), -1), level[far])
        return found


def range_minimum(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of ``values[start:end]`` for each pair; no range is empty."""
    out, width, longest = np.empty(len(start), values.dtype), 1, (end - start).max(initial=0)
    while width <= longest:  # values[i] is the least of the original values[i:i + width]
        fits = (end - start >= width) & (end - start < 2 * width)
        out[fits] = np.minimum(values[start[fits]], values[end[fits] - width])
        values, width = np.minimum(values[:-width], values[width:]), width * 2
    return out


class Shard:
    """The trie of some sorted, distinct paths.

    ``loads`` says what a node has besides its part of the trie: conversations that end there, and the
    sums of subtrees that earlier rounds have finished.  It holds (path, *LOADS) columns.
    """

    def __init__(self, paths: list[bytes], loads: np.ndarray, whole: bool) -> None:
        self.paths = paths
        turns = np.frombuffer(b"".join(paths), ">u8").reshape(-1, TURN // 8)
        sizes = np.array([len(path) // TURN for path in paths])
        starts = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(paths)), sizes)
        place = np.arange(len(turns)) - starts[row]
        old = (row > 0) & (place < sizes[row - 1])
        old[old] = (turns[old] == turns[(starts[row - 1] + place)[old]]).all(1)
        shared = np.zeros(len(paths), np.int64)  # how far each path follows the one before
        filled = np.flatnonzero(sizes)
        if len(filled):
            shared[filled] = np.minimum.reduceat(np.where(old, sizes[row], place), starts[filled])
        new = place >= shared[row]
        self.row, self.depth = np.r_[0, row[new]], np.r_[0, place[new] + 1]
        size = np.r_[0, turns[new, -1].astype(np.int64)]
        order = np.lexsort((self.row, self.depth))
        places = (self.depth * len(paths) + self.row)[order]

        def node_at(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
            return order[np.searchsorted(places, depth * len(paths) + row, "right") - 1]

        self.parent = node_at(self.row, np.maximum(self.depth - 1, 0))
        closed = np.r_[0, sizes[:-1] - shared[1:]]
        opening = np.repeat(np.tile([False, True], len(paths)), np.c_[closed, sizes - shared].ravel())
        opening = np.r_[True, opening, np.zeros(sizes[-1] + 1, bool)]
        tree, opens = Parentheses(opening), np.flatnonzero(opening)
        closes = tree.close(opens)
        self.end = tree.opened[closes]
        # The first path's nodes and those that only the end closes may go on in another shard.
        self.spine = np.zeros(len(opens), bool) if whole else (self.row == 0) | (closes >= len(opening) - sizes[-1] - 1)

        at = node_at(loads[0], loads[1])
        own = {name: np.full(len(opens), NO_ID if name == "least" else 0) for name in LOADS[1:]}
        for name, values in zip(LOADS[1:], loads[2:]):
            (np.minimum if name == "least" else np.add).at(own[name], at, values)
        self.own = own
        self.members = self._within(own["members"])
        self.least = range_minimum(own["least"], np.arange(len(opens)), self.end)
        self.children = own["children"] + np.bincount(self.parent[1:], minlength=len(opens))
        self.leaves = self._within(own["leaves"] + (~opening[opens + 1] & (own["children"] == 0)))
        self.saved = self._within(own["saved"] + (self.members - 1) * size)

    def _within(self, values: np.ndarray) -> np.ndarray:
        """The sum over each node's subtree."""
        sums = np.r_[0, np.cumsum(values)]
        return sums[self.end] - sums[:-1]

    def keys(self) -> np.ndarray:
        """A hash of each node's turns."""
        keys, stack = [], [hashlib.md5()]
        for row, depth in zip(self.row.tolist(), self.depth.tolist()):
            if depth:
                del stack[depth:]
                stack.append(stack[-1].copy())
                stack[-1].update(self.paths[row][(depth - 1) * TURN:depth * TURN])
            keys.append(stack[-1].hexdigest())
        return np.array(keys, object)

    def finished(self) -> pa.RecordBatch:
        """The nodes that no other shard has; a parent on the spine is named by its key."""
        keys, done = self.keys(), ~self.spine
        hanging = self.spine[self.parent] | (self.depth == 0)
        parent, above = self.least[self.parent], keys[self.parent]
        columns = [pa.array(keys[done], pa.string()), *map(pa.array, (self.least[done], self.depth[done])),
                   pa.array(parent[done], mask=hanging[done]), pa.array(above[done], pa.string(), mask=(~hanging | (self.depth == 0))[done]),
                   *map(pa.array, (self.members[done], self.children[done], self.leaves[done], self.saved[done]))]
        return _round_batch(columns, int(done.sum()))

    def spines(self) -> pa.RecordBatch:
        """The first and the last path, loaded with everything that hangs off them."""
        hanging = np.flatnonzero(~self.spine & self.spine[self.parent])
        sums = {"members": self.members, "least": self.least, "children": np.ones_like(self.members), "leaves": self.leaves,
                "saved": self.saved}
        for name, values in sums.items():
            (np.minimum if name == "least" else np.add).at(self.own[name], self.parent[hanging], values[hanging])
        loads: dict[int, list] = {0: [], len(self.paths) - 1: []}
        for node in np.flatnonzero(self.spine).tolist():
            load = {"depth": int(self.depth[node])} | {name: int(values[node]) for name, values in self.own.items()}
            loads[0 if self.row[node] == 0 else len(self.paths) - 1].append(load)
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in LOADS]))
        rows = pa.array([self.paths[row] for row in loads], pa.binary())
        return _round_batch([], len(loads), [rows, pa.array(list(loads.values()), kind)])


def _round_batch(node: list[pa.Array], n: int, spine: list[pa.Array] | None = None) -> pa.RecordBatch:
    """A batch of one kind of row; the columns of the other are null."""
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), *[pa.int64()] * 4]
    node = node or [pa.nulls(n, kind) for kind in kinds]
    loads = pa.list_(pa.struct([(name, pa.int64()) for name in LOADS]))
    names = ["key", "conv_id", "depth", "parent_conv_id", "parent_key", *NODE_COLUMNS[4:], "path", "loads"]
    return pa.RecordBatch.from_arrays(node + (spine or [pa.nulls(n, pa.binary()), pa.nulls(n, loads)]), names=names)


def merge_round(paths: DataFrame, alone: bool, shard_turns: int) -> DataFrame:
    """Finished nodes and spines of sorted partitions of (path, loads); ``alone``: there is one partition."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shard(whole: bool) -> Iterator[pa.RecordBatch]:
            rows = np.repeat(np.arange(len(held)), [len(load) for load in loads])
            trie = Shard(held, np.c_[rows, np.concatenate(loads)].T, whole)
            yield trie.finished()
            if not whole:
                yield trie.spines()

        held, loads, turns, before = [], [], 0, False
        for batch in batches:
            column = batch.column(1)
            values = np.c_[tuple(column.flatten().field(i).to_numpy() for i in range(len(LOADS)))]
            ends = np.cumsum(column.value_lengths().to_numpy())
            for path, load in zip(batch.column(0).to_pylist(), np.split(values, ends[:-1])):
                if turns >= shard_turns and len(held) >= 4:
                    yield from shard(False)
                    held, loads, turns, before = [], [], 0, True
                held.append(path)
                loads.append(load)
                turns += len(path) // TURN + 1
        if held:
            yield from shard(alone and not before)

    return paths.select("path", "loads").sortWithinPartitions("path").mapInArrow(work, ROUND)


def turn_keys(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, turn_key): role and text of each turn as a key of 24 bytes; nulls count as empty."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    size = F.octet_length(text).cast("long")
    hashed = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return turns.select("conv_id", "turn", F.unhex(F.concat(hashed, F.lpad(F.hex(size), 2 * SIZE, "0"))).alias("turn_key"))


def conversation_paths(keys: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): the keys of each conversation's turns in order, end to end.

    Turns stream through in order; a task holds no more than 24 bytes for each turn of one conversation.
    """
    rows = keys.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "turn_key")
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts = None, []
        for batch in batches:
            ids, paths = [], []
            for conv_id, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if conv_id != now:
                    if now is not None:
                        ids.append(now)
                        paths.append(b"".join(parts))
                    now, parts = conv_id, []
                if key:
                    parts.append(key)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(paths, pa.binary())], names=["conv_id", "path"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([b"".join(parts)])], names=["conv_id", "path"])

    return (rows.where("conv_id is not null").repartition(shuffle_partitions(rows.sparkSession), "conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "turn_key")
            .select("conv_id", "turn_key").mapInArrow(work, "conv_id long, path binary"))


def prefix_trie(keys: DataFrame, conversations: DataFrame | None = None,
                shard_turns: int = SHARD_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends in it.

    ``keys`` is what :func:`turn_keys` makes of (conv_id, turn, role, text) rows; ``conversations``
    (conv_id) may name more of them, which need have no turns.  Turns are put in order by number, null
    first, those of one number by their keys; repeated rows are repeated turns.  Rows without a
    conv_id belong to no conversation.  Without conversations there are no nodes.

    A node has ``key``, ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself included) and
    ``saved_tokens``: over its subtree, the bytes of each node's last text times the members beyond one.
    The second table has (key, conv_id) for every conversation.
    """
    paths = materialize(conversation_paths(keys, conversations))
    spark, size = keys.sparkSession, F.expr(f"octet_length(path) div {TURN}").cast("long")
    zero = F.lit(0).cast("long")
    distinct = paths.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("least"))
    rows = materialize(distinct.select("path", F.array(F.struct(*(
        value.alias(name) for name, value in zip(LOADS, (size, F.col("n"), F.col("n"), F.col("least"), zero, zero, zero))))).alias("loads")))
    parts, rounds = shuffle_partitions(spark), []
    while True:
        alone = parts == 1
        cut = F.substring("path", 1, RANGE_TURNS * TURN)
        dealt = rows.coalesce(1) if alone else rows.repartitionByRange(parts, cut)
        found = materialize(merge_round(dealt, alone, shard_turns))
        rounds.append(found.where("path is null").drop("path", "loads"))
        rows = found.where("path is not null").select("path", "loads")
        left, turns = rows.agg(F.count("*"), F.sum(size + 1)).first()
        if not left:
            break
        # A part gets four paths or more and gives two, so that every round has fewer.
        parts = max(min(-(-turns // shard_turns), left // 4), 1)
    # Nodes below a spine learn their parent's smallest member once that is known.
    nodes = rounds[0] if len(rounds) == 1 else reduce(DataFrame.unionByName, rounds)
    settled = nodes.where("parent_key is null").select(NODE_COLUMNS)
    if len(rounds) > 1:
        above = reduce(DataFrame.unionByName, rounds[1:]).select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
        hanging = attach_groups(nodes.where("parent_key is not null"), above, "parent_key")
        settled = settled.unionByName(hanging.withColumn("parent_conv_id", F.col("above")).select(NODE_COLUMNS))
    return settled, paths.select(F.md5("path").alias("key"), "conv_id")


def ends_digests(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256): the SHA-256 of the comma-joined ascending ids of the conversations ending at a node.

    The ids stream through in order, eight bytes each, and are never gathered.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(rows: list[tuple[str, str]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(2)],
                                              names=["key", "ends_sha256"])

        now, digest = None, None
        for batch in batches:
            rows = []
            for key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key == now:
                    digest.update(b",%d" % conv_id)
                else:
                    if now is not None:
                        rows.append((now, digest.hexdigest()))
                    now, digest = key, hashlib.sha256(b"%d" % conv_id)
            yield finished(rows)
        if now is not None:
            yield finished([(now, digest.hexdigest())])

    return (ends.select("key", "conv_id").repartition(shuffle_partitions(ends.sparkSession), "key")
            .sortWithinPartitions("key", "conv_id").mapInArrow(work, "key string, ends_sha256 string"))
