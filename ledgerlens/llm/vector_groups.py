"""Groups of nearly equal embeddings, found through a pivot-permutation index.

Each vector is described by its ``NEAREST`` nearest reference points (pivots), in order. Vectors that
are close see much the same pivots nearby. The inverted lists of the index name, for every two pivots, the
vectors that have both among their nearest, so vectors in one list share at least two pivots. Within
a list, a 64-bit sketch of signs drops most vectors without a likely partner; the full vectors of the
others are then compared.

A pair that several lists hold counts in one of them only: that of the two smallest pivots which it
shares. Equal vectors are one entry of the index with a number of copies. A list of very many
vectors is dealt out in tiles, two blocks of the list to a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table, staged
from ledgerlens.llm.components import connected_components

PIVOTS = 1024
NEAREST = 6
PIVOT_SAMPLE = 4096
MOST_ALIKE_PIVOTS = 0.8
MOST_SIGNS_APART = 16
BLOCK = 4096


def unit_rows(vectors: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors with length 1 in double precision, and which of them have a direction at all.

    NULL vectors, zero vectors and vectors with NULL or non-finite parts have none. Shorter vectors
    are filled up with zeros.
    """
    vectors = vectors.cast(pa.list_(pa.float64()))
    out, ends = np.zeros((len(vectors), dims)), vectors.offsets.to_numpy()
    parts = vectors.values.slice(ends[0], ends[-1] - ends[0]).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(vectors)), np.diff(ends))
    out[rows, np.arange(ends[0], ends[-1]) - ends[rows]] = parts
    largest = np.abs(out).max(axis=1, initial=0)
    sound = np.isfinite(largest) & (largest > 0)
    out[~sound] = 0
    out[sound] /= largest[sound, None]
    out[sound] /= np.linalg.norm(out[sound], axis=1, keepdims=True)
    return out, sound


def choose_pivots(vectors: DataFrame, dims: int) -> np.ndarray:
    """Reference points: vectors of a bounded sample that aren't much alike, and random directions if they don't suffice."""
    sample = vectors.select("embedding").where(F.col("embedding").isNotNull()).distinct().orderBy(F.xxhash64("embedding")).limit(PIVOT_SAMPLE).toArrow()
    rows, sound = unit_rows(sample["embedding"].combine_chunks(), dims)
    found = np.empty((0, dims))
    for row in rows[sound]:
        if len(found) < PIVOTS and (found @ row < MOST_ALIKE_PIVOTS).all():
            found = np.vstack([found, row])
    spare = np.random.default_rng(11).normal(size=(PIVOTS - len(found), dims))
    return np.vstack([found, spare / np.linalg.norm(spare, axis=1, keepdims=True)])


def describe(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vec_id, embedding`` with ``digest, nearest, signs`` of each vector; these are NULL for vectors without direction."""
    dims = pivots.shape[1]
    planes = np.random.default_rng(12).normal(size=(dims, 64))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, 2048):
                batch = whole.slice(lo, 2048)
                rows, sound = unit_rows(batch["embedding"], dims)
                near = np.argsort(-(rows @ pivots.T), axis=1, kind="stable")[:, :NEAREST]
                signs = np.packbits(rows @ planes > 0, axis=1).view(np.int64).ravel()
                digests = [hashlib.blake2b(row.tobytes(), digest_size=16).digest() if ok else None for row, ok in zip(rows, sound)]
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["embedding"], pa.array(digests, pa.binary()),
                     pa.array([n.tolist() if ok else None for n, ok in zip(near, sound)], pa.list_(pa.int32())), pa.array(signs, mask=~sound)],
                    ["vec_id", "embedding", "digest", "nearest", "signs"])

    kind = dict(vectors.dtypes)["embedding"]
    return vectors.mapInArrow(look, f"vec_id long, embedding {kind}, digest binary, nearest array<int>, signs long")


class Arena:
    """Rows of inverted lists, sorted by list and tile, in which each row is compared with those of its own tile."""

    def __init__(self, columns: dict[str, np.ndarray]):
        self.columns = columns
        self.tile = columns["tile"]

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of rows that their list is to count, as two arrays at a time.

        Rows at distance 1 come first, then those at distance 2, until no tile is that long.
        """
        block, even, nearest = (self.columns[c] for c in ("block", "even", "nearest"))
        low, high = self.columns["low"], self.columns["high"]
        left, step = np.arange(len(self.tile) - 1), 1
        while len(left):
            left = left[left + step < len(self.tile)]
            left = left[self.tile[left] == self.tile[left + step]]
            right = left + step
            use = even[left] | (block[left] != block[right])
            a, b = left[use], right[use]
            # No other shared pivot may be smaller than the higher of the list's two.
            shared = nearest[a][:, :, None] == nearest[b][:, None, :]
            smaller = (nearest[a] < high[a, None]) & (nearest[a] != low[a, None])
            first = ~(shared.any(axis=2) & smaller).any(axis=1)
            yield a[first], b[first]
            step += 1


def whole_tiles(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.Table]:
    """The rows of sorted batches in tables that never split a tile."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            tiles = table["tile"].to_numpy()
            cut = int(np.searchsorted(tiles, tiles[-1]))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def arena(table: pa.Table) -> Arena:
    columns = {c: table[c].to_numpy() for c in ("tile", "block", "even", "low", "high")}
    return Arena(columns | {"nearest": table["nearest"].combine_chunks().flatten().to_numpy().reshape(-1, NEAREST)})


def likely_rows(entries: DataFrame) -> DataFrame:
    """The entries with a partner in their tile whose signs leave a close direction possible."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            signs, likely = table["signs"].to_numpy(), np.zeros(table.num_rows, bool)
            for a, b in arena(table).pairs():
                close = np.bitwise_count(signs[a] ^ signs[b]) <= MOST_SIGNS_APART
                likely[a[close]] = likely[b[close]] = True
            yield from table.filter(pa.array(likely)).to_batches()

    return entries.mapInArrow(look, entries.schema)


def links_within(entries: DataFrame, dims: int, least_cosine: float) -> DataFrame:
    """``node, links, other``: how many copies of other vectors a node is linked with in its tile, and links that keep the tile's groups connected."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            rows, _ = unit_rows(table["embedding"].combine_chunks(), dims)
            copies, nodes = table["copies"].to_numpy(), table["node"].to_numpy()
            links, names, other = np.zeros(len(rows), np.int64), np.arange(len(rows)), np.arange(len(rows))
            for a, b in arena(table).pairs():
                close = np.einsum("ij,ij->i", rows[a], rows[b]) >= least_cosine
                a, b = a[close], b[close]
                links[a] += copies[b]
                links[b] += copies[a]
                apart = names[a] != names[b]
                for i, j in zip(a[apart].tolist(), b[apart].tolist()):
                    while names[i] != i:
                        i = names[i]
                    while names[j] != j:
                        j = names[j]
                    names[max(i, j)] = other[max(i, j)] = min(i, j)
                while (names != names[names]).any():
                    names = names[names]
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[found]), pa.array(links[found]), pa.array(nodes[other[found]])], ["node", "links", "other"])

    return entries.mapInArrow(look, "node long, links long, other long")


def similar_vectors(vectors: DataFrame, least_cosine: float = 0.95, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id``: how many other vectors each is linked with, and the smallest id it can reach.

    Two vectors are linked if their cosine is at least ``least_cosine``, in double precision. The index finds
    about 98 of 100 pairs of cosine 0.95 and nearly all closer ones. A vector that is NULL, zero or holds NULL or non-finite
    parts is linked with nothing. Vectors of different lengths are compared as if zeros followed the shorter one.
    Equal vectors are linked, also under one id. A NULL id counts as a vector, but names no group unless
    it is alone.
    """
    vectors = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"))
    dims = max(1, vectors.agg(F.max(F.size("embedding"))).first()[0] or 0)
    described = staged(describe(vectors, choose_pivots(vectors, dims)))
    nodes = staged(described.where("digest is not null").groupBy("digest", "nearest", "signs")
                   .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"), F.first("embedding").alias("embedding"))
                   .withColumn("node", F.monotonically_increasing_id()))

    low, high = F.col("two")[0], F.col("two")[1]
    both = F.expr("flatten(transform(nearest, a -> transform(filter(nearest, b -> b > a), b -> array(a, b))))")
    entries = nodes.select("node", "nearest", "signs", F.explode(both).alias("two")).select("node", "nearest", "signs", low.alias("low"), high.alias("high"))
    long_lists = staged(entries.groupBy("low", "high").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK)
                        .select("low", "high", (F.floor(F.col("size") / BLOCK) + 1).alias("blocks")))
    dealt = entries.join(long_lists, ["low", "high"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")) \
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
    tile = F.xxhash64("low", "high", F.least("block", "facing"), F.greatest("block", "facing"))
    dealt = dealt.select("node", "nearest", "signs", "low", "high", "block", tile.alias("tile"),
                         (F.col("block") == F.col("facing")).alias("even"))
    likely = staged(likely_rows(dealt.repartition("tile").sortWithinPartitions("tile")))

    full = likely.drop("signs").join(nodes.select("node", "copies", "embedding"), "node")
    links = staged(links_within(full.repartition("tile").sortWithinPartitions("tile"), dims, least_cosine))
    groups = connected_components(links, "node", "other")
    found = nodes.select("node", "digest", "copies", "least").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left") \
        .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = found.join(found.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    named = named.select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return described.select("vec_id", "digest").join(named, "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_groups(spark: SparkSession, location: str) -> DataFrame:
    """Groups of nearly equal vectors among all embeddings."""
    found = similar_vectors(read_table(spark, location, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
