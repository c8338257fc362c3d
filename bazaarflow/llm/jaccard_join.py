"""Exact similarity join of texts on the Jaccard index of their word shingles.

1 - Jaccard is a metric, so a pivot's distances prune pairs: two texts can only
lie within ``reach`` of each other if their distances to the pivot differ by at
most ``reach``. Texts of natural language are all about equally far (distance
1) from any pivot that isn't their near copy, so pivots picked at random would
prune nothing. The join therefore goes in steps, each of which is exact:

1. Rings around the empty set: sizes of linked sets differ by a bounded factor.
   Each ring is joined with itself and the part of the later ones within reach.
2. Blocks: within a ring, all possible shingles are dealt into more parts than
   linked sets can have differences. So they agree in at least one part
   entirely, and texts that share no such part need no comparison.
3. Regions: each block elects as pivot the text that is in most blocks. A
   pivot and all texts that share a block with it form its region. Texts within
   reach of the pivot are linked to it, which settles all pairs among them.
4. Bins: a short sentence in common is enough for one equal part, so most texts
   of a region have no near copy. Each set is reduced to one bit per bin of its
   shingles; two sets have at least as many differences as their bits. Only texts
   that could be linked by this measure go on, so few sets are shuffled.
5. Windows: the rest of a region is cut into shells by distance to the pivot.
   Only texts in the same or the next shell are compared, tile by tile; within
   a tile, further pivots cut windows recursively until few texts are left.

The links become groups in ``operators/graph.py``. Equal sets are one node from
the start, so copies are never compared, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import smallest_reachable
from ..sinks.handover import Handover
from .words import WordHashes, per_text, shingle_set, spread_bits, utf8

# Texts are picked by a broadcast list of up to this many ids (8 bytes each), else by shuffle.
BROADCAST_IDS = 1_000_000

# Texts of one shell that meet those of another in one task.
TILE_TEXTS = 400

# The same for texts that are compared by their bins alone.
TILE_BINS = 2_000

# Texts compared pair by pair without looking for another pivot.
LEAF_TEXTS = 64

RING_FACTOR = 1.25


def ring_starts(longest: int = 1 << 31) -> list[int]:
    """Smallest set size of each ring."""
    starts = [1]
    while starts[-1] < longest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * RING_FACTOR)))
    return starts


_RINGS = np.array(ring_starts())


@cache
def ring_parts(ring: int, percent: int) -> tuple[int, int]:
    """Most differences of linked sets in a ring, and how many parts to deal
    its shingles into: more than that, and enough for a set to have more filled
    parts than differences. Then linked sets agree in a filled part, and empty
    ones, which unrelated sets share as well, need no key."""
    smallest, largest = int(_RINGS[ring]), int(_RINGS[ring + 1]) - 1
    differences = (100 - percent) * largest // percent
    for parts in range(differences + 1, 2 * differences + 2):
        empty = parts * math.exp(-smallest / parts)
        if parts - empty - 2 * math.sqrt(empty) > differences:
            return differences, parts
    return differences, differences + 1


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the set's parts in its ring, and in every ring before where a
    linked set may lie. Sets with a Jaccard index of ``percent`` or more share
    at least one key."""
    size = len(shingles)
    if not size:
        return np.zeros(0, np.int64)
    ring = int(np.searchsorted(_RINGS, size, side="right")) - 1
    keys = []
    for at in range(ring, -1, -1):
        largest = int(_RINGS[at + 1]) - 1
        if 100 * largest < percent * size:
            break
        differences, parts = ring_parts(at, percent)
        part = (spread_bits(shingles) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part.astype(np.int64), spread_bits(shingles ^ np.uint64(0x5851F42D4C957F2D)))
        names = np.arange(parts, dtype=np.uint64) + np.uint64(at << 40)
        named = spread_bits(sums ^ spread_bits(names + np.uint64(1)))
        filled = np.bincount(part.astype(np.int64), minlength=parts) > 0
        keys.append(named[filled] if filled.sum() > differences else named)
    return np.concatenate(keys).view(np.int64)


def odd_bins(shingles: np.ndarray) -> np.ndarray:
    """Which bins hold an odd number of the set's shingles, as bits of 64-bit
    words. There are about as many bins as shingles, always a power of two."""
    bins = max(64, 1 << (len(shingles) - 1).bit_length())
    at = (spread_bits(shingles) >> np.uint64(32)) & np.uint64(bins - 1)
    odd = np.bincount(at.astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _keys(words: int, percent: int) -> Callable[[], Callable[[bytes], tuple]]:
    def start() -> Callable[[bytes], tuple]:
        hashes_of, seen = WordHashes(), set()

        def one(text: bytes) -> tuple[int | None, np.ndarray]:
            shingles = shingle_set(hashes_of.of(text.lower().split()), words)
            if not len(shingles):
                return None, _NONE
            node = _node(shingles)
            if node in seen:  # a copy's keys are known already
                return node, _NONE
            if len(seen) >= 1_000_000:
                seen.clear()
            seen.add(node)
            return node, part_keys(shingles, percent)

        return one

    return start


def _sketch(words: int) -> Callable[[], Callable[[bytes], tuple]]:
    def start() -> Callable[[bytes], tuple]:
        hashes_of = WordHashes()

        def one(text: bytes) -> tuple[int, int | None, np.ndarray]:
            shingles = shingle_set(hashes_of.of(text.lower().split()), words)
            return (len(shingles), _node(shingles), odd_bins(shingles)) if len(shingles) else (0, None, _NONE)

        return one

    return start


_NONE = np.zeros(0, np.int64)


def _node(shingles: np.ndarray) -> int:
    """A set's name: 64 bits of a hash of all its shingles."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _sets(words: int) -> Callable[[], Callable[[bytes], tuple]]:
    def start() -> Callable[[bytes], tuple]:
        hashes_of = WordHashes()
        return lambda text: (shingle_set(hashes_of.of(text.lower().split()), words).view(np.int64),)

    return start


def _distance(a: str, b: str) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return 1 - shared / (F.size(a) + F.size(b) - shared)


def _linked(a: str, b: str, percent: int) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= percent * (F.size(a) + F.size(b) - shared)


# ---- comparing the texts of one tile


def may_link(sizes: np.ndarray, bins: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each set could be linked to another one, judged by ``odd_bins`` (unsigned).

    Linked sets differ in at most (100 - percent) / (100 + percent) of the sum
    of their sizes. The longer bits are folded to the length of the shorter ones.
    """
    lengths = np.array([len(b) for b in bins])
    found = np.zeros(len(bins), bool)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths >= length)
        at = at[100 * sizes[lengths == length].max() >= percent * sizes[at]]
        folded = np.stack([np.bitwise_xor.reduce(bins[k].reshape(-1, length), axis=0) for k in at])
        own = np.flatnonzero(lengths[at] == length)
        step = max(1, 4_000_000 // folded.size)
        for first in range(0, len(own), step):
            rows = own[first : first + step]
            differ = np.bitwise_count(folded[rows, None] ^ folded[None]).sum(axis=2, dtype=np.int64)
            both = sizes[at[rows], None] + sizes[at][None]
            close = (100 + percent) * differ <= (100 - percent) * both
            close[np.arange(len(rows)), rows] = False
            found[at[rows]] |= close.any(axis=1)
            found[at] |= close.any(axis=0)
    return found


def _tile_candidates(percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(tile: pa.Table) -> pa.Table:
        bins = [np.asarray(b, np.int64).view(np.uint64) for b in tile["bins"].to_numpy()]
        return tile.select(["pivot", "node"]).filter(pa.array(may_link(tile["n_shingles"].to_numpy(), bins, percent)))

    return run


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Shingles that each two sets share, by products of 0/1 matrices that are
    built for some shingles at a time."""
    sizes = [len(s) for s in sets]
    names, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = times > 1
    place = np.cumsum(common) - 1
    use = common[column]
    owner, column = owner[use], place[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        total += held @ held.T
    return total


def close_pairs(sets: list[np.ndarray], at: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Linked pairs among ``sets[at]``. A pivot orders the texts by distance;
    both halves, the far one widened by the reach, are joined recursively."""
    if len(at) > LEAF_TEXTS:
        pivot = sets[at[0]]
        shared = np.array([np.isin(sets[k], pivot, assume_unique=True).sum() for k in at])
        distance = 1 - shared / (len(pivot) + np.array([len(sets[k]) for k in at]) - shared)
        middle = np.median(distance)
        near, far = distance <= middle, distance > middle - (1 - percent / 100) - 1e-9
        if max(near.sum(), far.sum()) < 0.8 * len(at):
            for half in (near, far):
                yield from close_pairs(sets, at[half], percent)
            return
    if len(at) < 2:
        return
    shared = _shared_counts([sets[k] for k in at])
    sizes = np.array([len(sets[k]) for k in at])
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    for a, b in zip(*np.nonzero(np.triu(linked, 1))):
        yield int(at[a]), int(at[b])


def spanning_pairs(pairs: Iterator[tuple[int, int]], size: int) -> Iterator[tuple[int, int]]:
    """Those of ``pairs`` of the numbers below ``size`` that connect what the
    earlier ones left apart: fewer than ``size``, with the same groups."""
    above = list(range(size))

    def top(k: int) -> int:
        while above[k] != k:
            above[k] = above[above[k]]
            k = above[k]
        return k

    for a, b in pairs:
        high, low = top(a), top(b)
        if high != low:
            above[low] = high
            yield a, b


def _tile_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_pylist()
        sets = [np.asarray(s, np.int64) for s in tile["shingles"].to_numpy()]
        pairs = list(spanning_pairs(close_pairs(sets, np.arange(len(sets)), percent), len(sets)))
        return pa.table({
            "src": pa.array([nodes[a] for a, _ in pairs], pa.int64()),
            "dst": pa.array([nodes[b] for _, b in pairs], pa.int64()),
        })

    return run


# ---- the join


def _listed(ids: DataFrame, work: Handover) -> DataFrame:
    """``ids`` to pick texts by: broadcast if there are few, so that the texts stay where they lie."""
    ids = work.save(ids)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _regions(keys: DataFrame, work: Handover) -> DataFrame:
    """``(pivot, node)``: the texts that share a block with each pivot."""
    parts = keys.select("node", F.explode("parts").alias("part"))
    # Most parts belong to one text. All are shuffled once, by part, to leave these out.
    holders = Window.partitionBy("part")
    blocks = work.save(
        parts.select("part", "node", F.min("node").over(holders).alias("low"), F.max("node").over(holders).alias("high"))
        .where("low < high").select("part", "node").distinct()
    )
    degrees = blocks.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    ranked = blocks.join(degrees, "node")
    pivots = ranked.groupBy("part").agg(F.max_by("node", F.struct("degree", "node")).alias("pivot"))
    return blocks.join(pivots, "part").where("node != pivot").select("pivot", "node").distinct()


def _candidates(regions: DataFrame, sketch: DataFrame, percent: int, work: Handover) -> DataFrame:
    """Those of ``regions`` whose text could be linked to another one of the region."""
    members = work.save(regions.union(regions.select("pivot", "pivot")).distinct())
    tiles = members.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / F.lit(TILE_BINS)).alias("tiles"))
    own = F.pmod(F.xxhash64("node"), F.col("tiles"))
    # Each text goes to the tiles that pair its own part of the region with each part.
    goals = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.struct(
        F.least("own", other).alias("a"), F.greatest("own", other).alias("b")))
    placed = members.join(tiles, "pivot").withColumn("own", own).select("pivot", "node", F.explode(goals).alias("tile"))
    bins = sketch.select("node", "n_shingles", "bins").join(members.select("node").distinct(), "node", "left_semi")
    found = placed.join(bins.dropDuplicates(["node"]), "node").groupBy("pivot", "tile").applyInArrow(
        _tile_candidates(percent), "pivot bigint, node bigint"
    )
    return found.where("node != pivot").distinct()


def _links(regions: DataFrame, sets: DataFrame, percent: int, work: Handover) -> DataFrame:
    """``(src, dst)``: links enough to connect all that are linked."""
    reach = 1 - percent / 100
    pivot_sets = sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("around"))
    placed = work.save(
        regions.join(sets, "node").join(pivot_sets, "pivot").select(
            "pivot", "node", _distance("shingles", "around").alias("distance"),
            _linked("shingles", "around", percent).alias("near"),
        )
    )
    # Shell 0 holds what is linked to the pivot. Others are as thick as the reach, so that
    # linked texts lie in the same shell or in neighbouring ones. Each shell includes its far
    # edge, as shell 0 does: a text linked to one at the reach may be at exactly twice the reach.
    shells = placed.withColumn("shell", F.when(F.col("near"), 0).otherwise(
        F.greatest(F.lit(1), F.floor((F.col("distance") - 1e-9) / F.lit(reach)))
    ).cast("int"))
    counts = work.save(shells.groupBy("pivot", "shell").agg(F.ceil(F.count(F.lit(1)) / F.lit(TILE_TEXTS)).alias("tiles")))
    own = F.pmod(F.xxhash64("node"), F.col("tiles"))

    def neighbour(step: int) -> DataFrame:
        return counts.select("pivot", (F.col("shell") + step).alias("shell"), F.col("tiles").alias(f"tiles{step}"))

    sized = shells.join(counts, ["pivot", "shell"]).join(neighbour(-1), ["pivot", "shell"], "left").join(
        neighbour(1), ["pivot", "shell"], "left"
    ).withColumn("own", own)
    # Each text goes to the tiles (its shell, a tile of it, a tile of the same or the next shell).
    same = F.when(F.col("shell") > 0, F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.struct(
        F.col("shell").alias("low"), F.least("own", other).alias("a"), F.greatest("own", other).alias("b"), F.lit(0).alias("step"))))
    upward = F.when(F.col("tiles-1") > 0, F.transform(F.sequence(F.lit(0), F.col("tiles-1") - 1), lambda other: F.struct(
        F.col("shell").alias("low"), F.col("own").alias("a"), other.alias("b"), F.lit(1).alias("step"))))
    downward = F.when(F.col("tiles1") > 0, F.transform(F.sequence(F.lit(0), F.col("tiles1") - 1), lambda other: F.struct(
        (F.col("shell") - 1).alias("low"), other.alias("a"), F.col("own").alias("b"), F.lit(1).alias("step"))))
    none = F.array().cast("array<struct<low:int,a:bigint,b:bigint,step:int>>")
    goals = F.concat(*[F.coalesce(x.cast("array<struct<low:int,a:bigint,b:bigint,step:int>>"), none) for x in (same, upward, downward)])
    tiles = sized.select("pivot", "node", F.explode(goals).alias("tile")).join(sets, "node")
    compared = tiles.groupBy("pivot", "tile").applyInArrow(_tile_links(percent), "src bigint, dst bigint")
    stars = placed.where("near").select(F.col("pivot").alias("src"), F.col("node").alias("dst"))
    return work.save(stars.unionByName(compared).distinct())


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """A row per document: ``doc_id``, ``n_shingles`` (distinct shingles of
    ``words`` words, A-Z lower-cased) and ``component_id``, the smallest
    ``doc_id`` reachable over links, itself included.

    Two documents are linked when their sets share at least ``percent`` percent
    of their union. A text of fewer words is one shingle; null, empty and blank
    texts have none and are linked with nothing. Repeated rows are copies of
    each other. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    work = Handover(spark, "jaccard-join")
    # The keys take as much room as the texts, so they are shuffled at once and not stored.
    keyed = per_text(_keys(words, percent), "node bigint, parts array<bigint>")
    regions = work.save(_regions(docs.where("doc_id is not null").select(keyed(utf8("text")).alias("k")).select("k.*"), work))
    sketched = per_text(_sketch(words), "n_shingles bigint, node bigint, bins array<bigint>")
    sketch = work.save(docs.select("doc_id", sketched(utf8("text")).alias("s")).select("doc_id", "s.*"))
    regions = work.save(_candidates(regions, sketch, percent, work))
    wanted = regions.select("node").union(regions.select("pivot")).distinct()
    chosen = sketch.where("doc_id is not null").join(wanted, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    shingled = per_text(_sets(words), "shingles array<bigint>")
    texts = docs.select("doc_id", "text").join(_listed(chosen, work), "doc_id")
    sets = work.save(texts.select("node", shingled(utf8("text"))["shingles"].alias("shingles")))

    labels = smallest_reachable(spark, _links(regions, sets, percent, work))
    nodes = sketch.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
    named = nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    firsts = named.groupBy("label").agg(F.min("first").alias("component_id"))
    components = work.save(named.join(firsts, "label").select("node", "component_id"))
    return sketch.select("doc_id", "n_shingles", "node").join(components, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near copies,
    and every text without shingles, with the columns of ``docs``."""
    others = near_groups(docs, words, percent).where("doc_id != component_id").select("doc_id").distinct()
    others = _listed(others, Handover(docs.sparkSession, "near-copies"))
    return docs.join(others, "doc_id", "left_anti").select(*[docs[f"`{c}`"] for c in docs.columns])
