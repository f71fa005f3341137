"""SimHash near-duplicate groups, with exact Hamming search by vantage-point trees.

A document's fingerprint takes the majority bit over the hashes of its word
shingles.  Fingerprints at most ``RADIUS`` bits apart are linked, and linked
documents form a group.

To find the links, a vantage-point tree over a bounded sample of fingerprints
cuts the Hamming space into shards.  Each inner node compares the distance to
its vantage point with a cut; by the triangle inequality two fingerprints
within the radius can fall on different sides only if both lie near the cut,
so those near it on one side are also sent to the other.  Every linked pair
thus meets in some shard, where smaller trees split it on until the rest can be
compared outright.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import by_document, saved, text_key
from quarry.llm.components import connected_components
from quarry.sources.tables import table

SHINGLE = 3
RADIUS = 2
HASH_SEED = 42
SAMPLE = 50_000
SHARD = 4_000
LEAF = 2_048


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a text's word shingles, ASCII letters in lower case (no words: 0)."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    gaps = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
    width = min(shingle, len(found))
    starts = np.concatenate([[0], gaps + 1])[:len(found) - width + 1].tolist()
    ends = np.concatenate([gaps, [len(joined)]])[width - 1:].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), 1 << 16):
        hashes = [xxhash.xxh64_intdigest(joined[s:e], HASH_SEED)
                  for s, e in zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big")


def distance(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.bitwise_count(points ^ to)


def choose_cut(points: np.ndarray, radius: int, tries: int = 8) -> tuple[np.uint64, int, bool] | None:
    """Vantage point, cut and the side that is copied near the cut, for the least work after the split.

    Points at most ``cut`` away are inside.  Returns None if no split makes
    both sides clearly smaller.
    """
    best, choice = 0.95 * len(points), None
    for point in points[np.linspace(0, len(points) - 1, min(tries, len(points))).astype(int)]:
        reached = np.concatenate([np.zeros(radius, dtype=np.int64),
                                  np.cumsum(np.bincount(distance(points, point), minlength=64 + radius))])
        inside = reached[radius:radius + 64]
        near_in, near_out = inside - reached[:64], reached[2 * radius:2 * radius + 64] - inside
        copied = np.minimum(near_in, near_out)
        outward = near_in <= near_out
        larger = np.maximum(inside + copied * ~outward, len(points) - inside + copied * outward)
        work = np.where((inside > 0) & (inside < len(points)), larger + copied, len(points))
        cut = int(work.argmin())
        if work[cut] < best:
            best, choice = work[cut], (point, cut, bool(outward[cut]))
    return choice


def split(away: np.ndarray, cut: int, copy_inside: bool, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which points go inside and which outside, given their distances; those near the cut on one side go to both."""
    inside = away <= cut
    if copy_inside:
        return inside, ~inside | (away > cut - radius)
    return inside | (away <= cut + radius), ~inside


def build_tree(points: np.ndarray, leaf: int, radius: int) -> list[tuple]:
    """Nodes (vantage point, cut, copied side, inside child, outside child); leaves are ``None``."""
    nodes: list = [None]
    waiting = [(0, points)]
    while waiting:
        at, part = waiting.pop()
        choice = choose_cut(part, radius) if len(part) > leaf else None
        if choice:
            sides = split(distance(part, choice[0]), choice[1], choice[2], radius)
            nodes[at] = (*choice, len(nodes), len(nodes) + 1)
            waiting += [(len(nodes), part[sides[0]]), (len(nodes) + 1, part[sides[1]])]
            nodes += [None, None]
    return nodes


def route(nodes: list, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Shard number and its points."""
    waiting = [(0, points)]
    while waiting:
        at, part = waiting.pop()
        if not len(part):
            continue
        if nodes[at] is None:
            yield at, part
            continue
        point, cut, copied, inner, outer = nodes[at]
        sides = split(distance(part, point), cut, copied, radius)
        waiting += [(inner, part[sides[0]]), (outer, part[sides[1]])]


def _roots(points: np.ndarray, radius: int) -> np.ndarray:
    """For each point, the first point of its component, by comparing all with all in blocks."""
    roots, open_ = np.arange(len(points)), np.arange(len(points))
    while len(open_):
        part, now, lonely = points[open_], roots[open_], np.zeros(len(open_), dtype=bool)
        step = max(1, (1 << 20) // len(part))
        for at in range(0, len(part), step):
            near = distance(part[at:at + step, None], part[None, :]) <= radius
            now[at:at + step] = np.where(near, roots[open_][None, :], len(points)).min(axis=1)
            lonely[at:at + step] = near.sum(axis=1) == 1
        now = np.minimum(now, roots[now])
        if (now == roots[open_]).all():
            break
        roots[open_] = now
        open_ = open_[~lonely]
    return roots


def _masks(radius: int) -> Iterator[np.uint64]:
    """Every difference of 1 to ``radius`` bits."""
    level = {0}
    for _ in range(radius):
        level = {m | 1 << b for m in level for b in range(64) if not m >> b & 1}
        yield from map(np.uint64, sorted(level))


def shard_links(points: np.ndarray, radius: int = RADIUS, leaf: int = LEAF) -> np.ndarray:
    """Pairs (point, other point) that connect all points within ``radius`` of each other, directly or by steps.

    A part that no vantage point can split is small in span but may hold many
    points; there each possible neighbour is looked up instead.
    """
    found, waiting = [np.empty((0, 2), dtype=np.uint64)], [np.unique(points)]
    while waiting:
        part = waiting.pop()
        choice = choose_cut(part, radius) if len(part) > leaf else None
        if choice:
            waiting += [part[side] for side in split(distance(part, choice[0]), choice[1], choice[2], radius)]
        elif len(part) <= 16 * leaf:
            roots = _roots(part, radius)
            moved = roots != np.arange(len(part))
            found.append(np.stack([part[moved], part[roots[moved]]], axis=1))
        else:
            for mask in _masks(radius):
                other = part ^ mask
                at = np.minimum(np.searchsorted(part, other), len(part) - 1)
                hit = (part[at] == other) & (part < other)
                found.append(np.stack([part[hit], other[hit]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def hamming_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints (one long column) within ``radius`` bits.

    The tree is fitted on about ``SAMPLE`` fingerprints, chosen by hash; every
    fingerprint is then routed through it.
    """
    spark, name = prints.sparkSession, prints.columns[0]
    total = prints.count()
    share = min(1.0, SAMPLE / max(total, 1))
    chosen = F.abs(F.xxhash64(name) / 2.0 ** 63) <= share
    sample = np.array([r[0] for r in prints.where(chosen).collect()], dtype=np.int64).view(np.uint64)
    tree = spark.sparkContext.broadcast(build_tree(np.sort(sample), max(8, int(SHARD * share)), radius))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, part in route(tree.value, batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), radius):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), shard, dtype=np.int32)), pa.array(part.view(np.int64))], names=["shard", "p"])

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(shard_links(rows["p"].to_numpy().view(np.uint64), radius).view(np.int64), columns=["a", "b"])

    return prints.mapInArrow(send, "shard int, p long").groupBy("shard").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row per document: ``doc_id``, ``key`` (hash of its text), ``fingerprint`` and ``first``.

    ``first`` is the group's member (``doc_id``, ``key``) with the smallest id;
    members without an id come last.  Texts without words, null ones included,
    have fingerprint 0 and are grouped like any other.  The number of rows stays.
    """
    mark = F.arrow_udf(lambda texts: pa.array(
        np.array([fingerprint(t, shingle) for t in texts.to_pylist()], dtype=np.uint64).view(np.int64)), "long")
    prints = saved(docs.select("doc_id", text_key(F.col("text")).alias("key"),
                               mark(F.col("text").cast("binary")).alias("fingerprint")), "fingerprints")
    member = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    groups = saved(prints.groupBy("fingerprint").agg(F.min(member).alias("first")), "fingerprint-groups")
    parts = saved(connected_components(hamming_links(groups.select("fingerprint"), radius)), "fingerprint-components")
    linked = groups.join(parts, F.col("fingerprint") == F.col("node"))
    firsts = saved(linked.groupBy("component").agg(F.min("first").alias("part_first")), "component-firsts")
    resolved = saved(groups.join(parts.join(firsts, "component"), F.col("fingerprint") == F.col("node"), "left")
                     .select("fingerprint", F.coalesce("part_first", "first").alias("first")), "resolved-fingerprints")
    return prints.join(resolved, "fingerprint").select(
        "doc_id", "key", "fingerprint", F.struct("first.doc_id", "first.key").alias("first"))


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Of rows that repeat both ``doc_id`` and text, null ids included, one stays.
    """
    groups = near_duplicates(docs, shingle, radius)
    is_first = F.struct("doc_id", "key").eqNullSafe(F.col("first"))
    found = saved(groups.groupBy("doc_id", "key").agg(F.first(is_first).alias("stays"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1 OR NOT stays"), "near-duplicates")
    single = by_document(docs, found.select("doc_id", "key"), "left_anti").select("row.*")
    repeated = found.where("stays").select("doc_id", "key")
    if repeated.isEmpty():
        return single
    return single.union(by_document(docs, repeated, "left_semi").groupBy("_doc", "_hash").agg(F.first("row").alias("row")).select("row.*"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and the smallest ``doc_id`` among those it is linked with."""
    return near_duplicates(table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))
