"""Prefix trie of conversations: which first turns are shared, by how many, and what storing them once would save.

Conversations with the same turns are first counted together.  The others are
dealt to shards by their first turns.  A prefix with too much below it for one
shard is shared: its conversations are dealt by a longer prefix, and it appears
in several shards.  Each shard packs its turns into a double array: the child of
state s by turn t stands in slot ``base[s] + t``, and ``check`` of that slot is
s.  Every figure of a node is a sum or a minimum, so those of shared nodes are
merged over all shards; whatever must count once there is counted by the shard
that holds the node's first conversation.

Turns are compared by a 128-bit hash of role and text, and prefixes by one of
their turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import saved

#: Turns of different conversations in a shard, about.
SHARD = 500_000
SEQUENCE = ["length", "high", "low"]
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def conversation_turns(turns: DataFrame, conversations: DataFrame | None, size: Column) -> DataFrame:
    """(``conv_id``, ``steps``): the turns of each conversation in order, as hash (``high``, ``low``) and ``size``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    step = F.struct("turn", F.xxhash64(role, text).alias("high"), F.xxhash64(F.lit(1), role, text).alias("low"), size.cast("long").alias("size"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", step.alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
    steps = F.transform(F.sort_array(F.collect_list("step")), lambda s: F.struct(s["high"], s["low"], s["size"]))
    return rows.groupBy("conv_id").agg(steps.alias("steps"))


def prefix_hashes(steps: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and depth (from 1) of every step, and the hash (two columns) of the prefix that ends there.

    The hash adds up each turn's hash times a power of an odd number, so that it
    depends on the order.
    """
    lengths = np.diff(steps.offsets.to_numpy())
    row = np.repeat(np.arange(len(lengths)), lengths)
    start = np.cumsum(lengths) - lengths
    depth = np.arange(len(row)) - start[row] + 1
    flat = steps.flatten()
    turns = np.stack([flat.field(k).to_numpy(zero_copy_only=False) for k in ("high", "low")], axis=1).view(np.uint64)
    powers = np.cumprod(np.tile(FACTORS, (depth.max(initial=0) + 1, 1)), axis=0, dtype=np.uint64)
    sums = np.cumsum(np.concatenate([np.zeros((1, 2), dtype=np.uint64), turns * powers[depth - 1]]), axis=0, dtype=np.uint64)
    return row, depth, (sums[1:] - sums[start[row]]).view(np.int64)


def with_path(conversations: DataFrame) -> DataFrame:
    """Add ``length``, ``high`` and ``low``: the hash of the whole conversation."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, depth, hashes = prefix_hashes(batch.column(1))
            whole = np.zeros((len(batch), 3), dtype=np.int64)
            whole[row] = np.column_stack([depth, hashes])
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, whole.T)], names=["conv_id", "steps", *SEQUENCE])

    return conversations.mapInArrow(add, "conv_id long, steps array<struct<high:long,low:long,size:long>>, length long, high long, low long")


def prefixes(sequences: DataFrame) -> DataFrame:
    """One row per sequence and depth: the sequence, ``depth``, the prefix's hash and the sequence's first conversation."""
    def list_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, depth, hashes = prefix_hashes(batch.column(4))
            yield pa.RecordBatch.from_arrays([*(batch.column(i).take(pa.array(row)) for i in range(4)), *map(pa.array, (depth, *hashes.T))],
                                             names=[*SEQUENCE, "first", "depth", "prefix_high", "prefix_low"])

    return sequences.select(*SEQUENCE, "first", "steps").mapInArrow(
        list_, "length long, high long, low long, first long, depth long, prefix_high long, prefix_low long")


def deal(sequences: DataFrame, shard: int) -> DataFrame:
    """Add ``shard`` and ``firsts``: the first conversation of each shared prefix, by depth from 1.

    At least two sequences start with a shared prefix, so its node has children.
    """
    rows = prefixes(sequences)
    prefix = ["depth", "prefix_high", "prefix_low"]
    shared = saved(rows.groupBy(prefix).agg(F.sum("length").alias("turns"), F.count(F.lit(1)).alias("sequences"), F.min("first").alias("prefix_first"))
                   .where((F.col("turns") > shard) & (F.col("sequences") > 1)).drop("turns", "sequences"), "shared-prefixes")
    own = F.when(F.col("prefix_first").isNull(), F.struct("depth", "prefix_high", "prefix_low"))
    dealt = rows.join(shared, prefix, "left").groupBy(SEQUENCE).agg(
        F.min(own).alias("own"), F.sort_array(F.collect_list(F.when(F.col("prefix_first").isNotNull(), F.struct("depth", "prefix_first")))).alias("shared"))
    shards = (sequences.agg(F.sum("length")).first()[0] or 0) // shard + 1
    key = F.coalesce(F.xxhash64("own.prefix_high", "own.prefix_low"), F.xxhash64("high", "low"))
    return sequences.join(dealt, SEQUENCE, "left").select(
        "first", "n", "steps", F.coalesce(F.col("shared.prefix_first"), F.array().cast("array<long>")).alias("firsts"),
        F.pmod(key, F.lit(shards)).alias("shard"))


class DoubleArray:
    """Trie states in two arrays; state 0 is the root."""

    def __init__(self) -> None:
        self.base = np.zeros(1024, dtype=np.int64)
        self.check = np.full(1024, -1, dtype=np.int64)
        self.check[0] = 0
        self.low = 1

    def _free(self, start: int, n: int) -> np.ndarray:
        """The first ``n`` free slots from ``start``."""
        width = 2 * n + 64
        while True:
            if start + width > len(self.check):
                more = max(len(self.check), start + width - len(self.check))
                self.base = np.concatenate([self.base, np.zeros(more, dtype=np.int64)])
                self.check = np.concatenate([self.check, np.full(more, -1, dtype=np.int64)])
            found = start + np.flatnonzero(self.check[start:start + width] < 0)[:n]
            if len(found) == n:
                return found
            width *= 2

    def _fit(self, turns: np.ndarray) -> int:
        """A base at which the slots of all these ascending turns are free."""
        start, tries, span = self.low, 16, turns - turns[0]
        while True:
            slots = self._free(start, tries)
            self._free(int(slots[-1] + span[-1]), 1)
            fits = np.flatnonzero((self.check[slots[:, None] + span] < 0).all(axis=1))
            if len(fits):
                return int(slots[fits[0]] - turns[0])
            start, tries = int(slots[-1]) + 1, min(2 * tries, max(16, (1 << 20) // len(turns)))

    def add(self, states: np.ndarray, turns: np.ndarray) -> None:
        """Give each state its child by the turn beside it; all children of a state are added at once."""
        pairs = np.unique(np.stack([states, turns], axis=1), axis=0)
        starts = np.flatnonzero(np.diff(pairs[:, 0], prepend=-1))
        sizes = np.diff(starts, append=len(pairs))
        for at, n in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            state, children = pairs[at, 0], pairs[at:at + n, 1]
            self.base[state] = self._fit(children)
            self.check[self.base[state] + children] = state
        state, child = pairs[starts[sizes == 1]].T
        if len(state):
            slots = self._free(self.low, len(state))
            self.base[state] = slots - child
            self.check[slots] = state
            self.low = int(slots[-1]) + 1

    def walk(self, states: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each state by the turn beside it, or -1."""
        slots = self.base[states] + turns
        inside = (slots > 0) & (slots < len(self.check))
        return np.where(inside & (self.check[np.where(inside, slots, 0)] == states), slots, -1)


def dense_ids(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Numbers from 0 for different pairs."""
    order = np.lexsort((low, high))
    new = np.concatenate([[False], (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)])[:len(order)]
    out = np.empty(len(order), dtype=np.int64)
    out[order] = np.cumsum(new)
    return out


NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ended_by long, shared boolean"


def shard_nodes(first: np.ndarray, n: np.ndarray, steps: pa.ListArray, firsts: pa.ListArray, root_first: int) -> pd.DataFrame:
    """The nodes of the trie of some sequences, with the columns ``NODE``."""
    offsets, flat = steps.offsets.to_numpy() - steps.offsets[0].as_py(), steps.flatten()
    turns = dense_ids(*(flat.field(k).to_numpy(zero_copy_only=False) for k in ("high", "low")))
    size, lengths = flat.field("size").to_numpy(zero_copy_only=False), np.diff(offsets)
    known, known_at = firsts.flatten().to_numpy(zero_copy_only=False), firsts.offsets.to_numpy() - firsts.offsets[0].as_py()
    n_shared = np.diff(known_at)

    trie, rows, states, levels = DoubleArray(), np.arange(len(first)), np.zeros(len(first), dtype=np.int64), []
    while len(rows):
        levels.append((rows, states))
        rows, states = rows[lengths[rows] > len(levels) - 1], states[lengths[rows] > len(levels) - 1]
        if len(rows):
            next_turn = turns[offsets[rows] + len(levels) - 1]
            trie.add(states, next_turn)
            states = trie.walk(states, next_turn)

    total = len(trie.check)
    conv, count, cost, ended = np.full(total, np.iinfo(np.int64).max), *np.zeros((2, total), dtype=np.int64), np.full(total, -1)
    shared, once, depths = np.zeros(total, dtype=bool), np.zeros(total, dtype=bool), np.full(total, -1)
    children, leaves, saving = np.zeros((3, total), dtype=np.int64)
    ended_by = np.zeros(total, dtype=np.int64)
    for depth, (rows, states) in enumerate(levels):
        depths[states] = depth
        np.add.at(count, states, n[rows])
        part = n_shared[rows] >= depth
        firsts_here = np.full(len(rows), root_first) if depth == 0 else known[np.where(part, known_at[rows] + depth - 1, 0)] if len(known) else first[rows]
        np.minimum.at(conv, states, np.where(part, firsts_here, first[rows]))
        shared[states] = part
        once[states[~part | (firsts_here == first[rows])]] = True
        if depth:
            cost[states] = size[offsets[rows] + depth - 1]
        done = lengths[rows] == depth
        ended[states[done]], ended_by[states[done]] = 1, first[rows[done]]
    for depth in range(len(levels) - 1, -1, -1):
        at = np.unique(levels[depth][1])
        leaves[at] += (children[at] == 0) & ~shared[at]
        saving[at] += (count[at] - once[at]) * cost[at]
        if depth:
            for total_, part in ((children, once), (leaves, leaves), (saving, saving)):
                np.add.at(total_, trie.check[at], part[at])
    at = np.flatnonzero(depths >= 0)
    parent = pd.array(conv[trie.check[at]], dtype="Int64")
    parent[depths[at] == 0] = pd.NA
    ender = pd.array(ended_by[at], dtype="Int64")
    ender[ended[at] < 0] = pd.NA
    return pd.DataFrame({"conv_id": conv[at], "depth": depths[at], "parent_conv_id": parent, "n_convs": count[at], "n_children": children[at],
                         "n_leaves": leaves[at], "saved_tokens": saving[at], "ended_by": ender, "shared": shared[at]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, size: Column | None = None, shard: int = SHARD) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of all conversations, and which conversations are equal.

    ``turns`` has ``conv_id`` (a whole number), ``turn`` (null first), ``role``
    and ``text``; null roles and texts are empty.  ``conversations`` may name
    further ones, without turns.  Rows without a ``conv_id`` are ignored; repeated
    rows are further turns, and turns of one number are put in a fixed order.

    A node is a sequence of first turns, the root the empty one.  It has
    ``conv_id`` (the smallest that starts so) and ``depth``, which together name
    it, its parent's ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes at or below it), ``saved_tokens`` (what its
    subtree saves when shared turns are stored once, by ``size``, or else bytes)
    and ``ended_by``.  The second table ties every ``conv_id`` to ``same_as``,
    the smallest with the same turns; ``ended_by`` is the ``same_as`` of those
    that end at the node.

    The turns of one conversation must fit in a task, at 24 bytes each.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) if size is None else size
    paths = saved(with_path(conversation_turns(turns, conversations, size)), "conversation-paths")
    sequences = saved(paths.groupBy(SEQUENCE).agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n"), F.any_value("steps").alias("steps")), "turn-sequences")
    root_first = sequences.agg(F.min("first")).first()[0]

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        column = {c: rows.column(c).chunk(0) for c in ("first", "n", "steps", "firsts")}
        nodes = shard_nodes(column["first"].to_numpy(), column["n"].to_numpy(), column["steps"], column["firsts"], root_first)
        return pa.Table.from_pandas(nodes, preserve_index=False)

    nodes = saved(deal(sequences, shard).groupBy("shard").applyInArrow(build, NODE), "trie-nodes")
    merged = (nodes.where("shared").groupBy("conv_id", "depth", "parent_conv_id")
              .agg(*[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ended_by").alias("ended_by"))
              .withColumn("n_leaves", F.greatest("n_leaves", F.lit(1))))
    same = paths.select("conv_id", *SEQUENCE).join(sequences.select(*SEQUENCE, F.col("first").alias("same_as")), SEQUENCE).select("conv_id", "same_as")
    return nodes.where("NOT shared").drop("shared").unionByName(merged), same


def id_digests(members: DataFrame) -> DataFrame:
    """SHA-256 (``digest``) of the ascending, comma-joined ``conv_id`` of each ``same_as``.

    A large group is joined to texts in many tasks; only these pass through one
    task, in order, and are hashed as they come.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, ids = (batch.column(i).to_numpy() for i in (0, 1))
            starts = np.flatnonzero(np.diff(group, prepend=group[:1] - 1))
            texts = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(group[starts]), pa.array(ids[starts]), pa.array(texts, pa.string())], names=["same_as", "at", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, hashlib.sha256()
        for batch in batches:
            out = []
            for group, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if group == now:
                    state.update(b",")
                else:
                    out.append((now, state.hexdigest()))
                    now, state = group, hashlib.sha256()
                state.update(text.encode())
            yield pa.RecordBatch.from_pylist([{"same_as": g, "digest": d} for g, d in out if g is not None], schema)
        yield pa.RecordBatch.from_pylist([{"same_as": now, "digest": state.hexdigest()}] if now is not None else [], schema)

    schema = pa.schema([("same_as", pa.int64()), ("digest", pa.string())])
    texts = (members.select("same_as", "conv_id").repartitionByRange("same_as", "conv_id").sortWithinPartitions("same_as", "conv_id")
             .mapInArrow(join, "same_as long, at long, ids string"))
    return texts.repartition("same_as").sortWithinPartitions("same_as", "at").mapInArrow(digest, "same_as long, digest string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie`, with ``ends_sha256``: a digest of the conversations that end at each."""
    nodes, same = prefix_trie(turns, conversations)
    found = nodes.join(id_digests(same).withColumnRenamed("same_as", "ended_by"), "ended_by", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
