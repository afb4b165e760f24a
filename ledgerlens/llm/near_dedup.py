"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. Of ``HASHES`` minima over the set, bands of
``BAND_ROWS`` name the buckets that a document falls into, and the lowest two bits of each
minimum form a packed signature. Pairs from one bucket go on if the agreement of their signatures,
corrected for chance, leaves a similarity near the threshold possible. What goes on is confirmed
on the full shingle sets.

Documents with equal sets are one node from the start. In each bucket all nodes are first compared
with one of them, so a bucket of n near copies costs n comparisons. Then only nodes of a bucket
that are still in different components are compared with each other, so that no link which could
join two components is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import free_name, read_table, staged
from ledgerlens.llm.components import connected_components

HASHES = 160
BAND_ROWS = 5
SLACK = 0.2
PIECE_BYTES = 1 << 20
PAIRS_PER_TASK = 500
STRAGGLERS = 256
ROWS_PER_SLICE = 20_000
BASE = np.uint64(0x9E3779B97F4A7C15)
BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True
_draw = np.random.default_rng(17)
FACTORS = _draw.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _draw.integers(0, 1 << 63, HASHES, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(32)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, in order; words end at ASCII white space, and A to Z count as a to z."""
    text, start, found = text.lower(), 0, []
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        letters = np.frombuffer(text, np.uint8, end - start, start)
        edges = np.flatnonzero(np.diff(BLANK[letters].astype(np.int8), prepend=1, append=1))
        first, last = edges[::2], edges[1::2]
        powers = np.cumprod(np.full(len(letters) + 1, BASE))
        sums = np.append(np.uint64(0), np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * powers[:-1]))
        # Divided by the power at which a word starts, its hash is the same wherever it stands.
        found.append(mixed((sums[last] - sums[first]) * np.cumprod(np.full(len(letters) + 1, np.uint64(pow(int(BASE), -1, 1 << 64))))[first]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; a text with fewer words is one shingle, one without words has none."""
    hashes = word_hashes((text or "").encode())
    size = min(words, len(hashes))
    if not size:
        return hashes
    total = np.full(len(hashes) - size + 1, np.uint64(size))
    for step in range(size):
        total = mixed(total * BASE + hashes[step:len(hashes) - size + 1 + step])
    return np.unique(total)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 2048):
        part = shingles[start:start + 2048]
        np.minimum(least, (FACTORS[:, None] * part + OFFSETS[:, None]).min(axis=1), out=least)
    return mixed(least)


def sketch(docs: DataFrame, words: int, doc_id: str, text: str) -> DataFrame:
    """``doc_id, n_shingles, set_id, signature, bands``; the last three are NULL for texts without words."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.arange(0, 64, 2, dtype=np.uint64)
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                columns: tuple[list, ...] = ([], [], [], [])
                for body in part[1]:
                    shingles = shingle_set(body.as_py(), words)
                    row = (len(shingles), None, None, None)
                    if len(shingles):
                        least = minima(shingles)
                        signature = ((least & np.uint64(3)).reshape(-1, 32) << places).sum(axis=1, dtype=np.uint64)
                        bands = np.arange(HASHES // BAND_ROWS, dtype=np.uint64)
                        for column in least.reshape(-1, BAND_ROWS).T:
                            bands = mixed(bands * BASE + column)
                        row = (len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), signature.view(np.int64), bands.view(np.int64))
                    for column, value in zip(columns, row):
                        column.append(value)
                kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part[0], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                                 ["doc_id", "n_shingles", "set_id", "signature", "bands"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        describe, "doc_id long, n_shingles long, set_id binary, signature array<long>, bands array<long>")


def likely_similar(one: Column, other: Column, threshold: float) -> Column:
    """Whether two signatures leave a similarity of ``threshold`` possible.

    Two unequal minima agree in both bits by chance one time in four.
    """
    agreed = F.lit(HASHES)
    for i in range(HASHES // 32):
        differ = one[i].bitwiseXOR(other[i])
        agreed = agreed - F.bit_count(differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return (agreed / HASHES - 0.25) / 0.75 >= threshold - SLACK


def trials_with_hubs(pairs: DataFrame) -> DataFrame:
    """Trials (see :func:`confirm`) of pairs ``a, b`` in which few nodes ``a`` have many partners.

    A node in very many pairs is compared by as many tasks as it needs.
    """
    counts = pairs.groupBy("a").agg(F.floor(F.count("*") / PAIRS_PER_TASK + 1).alias("tasks"))
    dealt = pairs.join(counts, "a").withColumn("arena", F.xxhash64("a", F.pmod(F.xxhash64("b"), "tasks")))
    return dealt.select("arena", F.col("b").alias("node"), F.array("a").alias("against")) \
        .union(dealt.select("arena", "a", F.lit(None).cast("array<long>")).distinct())


def trials_across(members: DataFrame, threshold: float) -> DataFrame:
    """Trials of all likely pairs of one bucket whose nodes lie in different components.

    ``members`` has a row for each bucket and node. Most nodes of a bucket lie in its ``main``
    component. The others, in blocks of about ``STRAGGLERS``, are compared with all nodes of the
    bucket by their signatures; so a bucket costs its size times its stragglers, not its size squared.
    A pair with several common buckets is left to the first.
    """
    least = (0.25 + 0.75 * (threshold - SLACK)) * HASHES
    even = np.uint64(0x5555555555555555)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arena, held, found = None, [], set()

        def close() -> pa.RecordBatch:
            return trial_rows([(arena, a, None) for a in sorted(found)])

        for batch in batches:
            columns = [batch[c].to_numpy(zero_copy_only=False) for c in ("arena", "straggler", "bucket", "node", "component", "in_main")]
            signatures = batch["signature"].flatten().to_numpy().view(np.uint64).reshape(-1, HASHES // 32)
            bands = batch["bands"].flatten().to_numpy().reshape(-1, HASHES // BAND_ROWS)
            rows: list[tuple[int, int, list[int] | None]] = []
            for i, (own, straggler, bucket, node, component, in_main) in enumerate(zip(*columns)):
                if own != arena:
                    yield close()
                    arena, held, found, stacked = own, [], set(), None
                if straggler:
                    held.append((node, component, signatures[i], bands[i]))
                    continue
                if stacked is None:
                    stacked = [np.array(c) for c in zip(*held)]
                nodes, components, theirs, their_bands = stacked
                differ = theirs ^ signatures[i]
                agreed = HASHES - np.bitwise_count((differ | differ >> np.uint64(1)) & even).sum(axis=1, dtype=np.int64)
                likely = np.flatnonzero((agreed >= least) & (components != component) & (in_main | (nodes < node)))
                first = (their_bands[likely] == bands[i]).argmax(axis=1)
                likely = likely[bands[i][first] == bucket]
                if len(likely):
                    found.update(nodes[likely].tolist())
                    rows.append((own, node, nodes[likely].tolist()))
            yield trial_rows(rows)
        yield close()

    strays = F.count(F.when(F.col("component") != F.col("main"), 1))
    sizes = members.groupBy("bucket").agg(F.floor(strays / STRAGGLERS + 1).alias("blocks"), F.floor(F.count("*") / ROWS_PER_SLICE + 1).alias("slices"))
    sized = members.join(sizes, "bucket").withColumn("in_main", F.col("component") == F.col("main"))
    block, part = F.pmod(F.xxhash64("node"), "blocks"), F.pmod(F.xxhash64("node", F.lit(1)), "slices")
    columns = ["bucket", "node", "component", "in_main", "signature", "bands"]
    dealt = sized.where("not in_main").select(*columns, block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.lit(True).alias("straggler")) \
        .union(sized.select(*columns, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), part.alias("slice"), F.lit(False).alias("straggler")))
    dealt = dealt.withColumn("arena", F.xxhash64("bucket", "block", "slice"))
    return dealt.repartition("arena").sortWithinPartitions("arena", F.col("straggler").desc()).mapInArrow(
        compare, "arena long, node long, against array<long>")


def trial_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int64())))],
                                      ["arena", "node", "against"])


def confirm(trials: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar: 100 x intersection >= percent x union.

    An arena is a group of trials for one task. In it, a row without ``against`` brings in a node that
    others are compared with; any other row names the nodes to compare its own with.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arena, sets = None, {}
        for batch in batches:
            linked: tuple[list, list] = ([], [])
            for own, node, against, body in zip(*(batch[c] for c in ("arena", "node", "against", "text"))):
                if own.as_py() != arena:
                    arena, sets = own.as_py(), {}
                shingles = shingle_set(body.as_py(), words)
                if not against.is_valid:
                    sets[node.as_py()] = shingles
                    continue
                for other in against.as_py():
                    most = len(sets[other]) + len(shingles)
                    common = most - len(np.union1d(sets[other], shingles))
                    if 100 * common >= percent * (most - common):
                        linked[0].append(other)
                        linked[1].append(node.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in linked], ["a", "b"])

    return trials.join(texts, "node").select("arena", "node", "against", "text").repartition("arena") \
        .sortWithinPartitions("arena", F.col("against").isNotNull()).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the size of its set and the smallest id that it is linked to, directly or not.

    Texts without words are linked with nothing. Rows that share an id count as one document with
    the links of all; rows with a NULL id stay apart, with a NULL component. A pair of similarity 0.8
    shares no bucket about once in 300,000 pairs.
    """
    sketches = staged(sketch(docs, words, doc_id, text))
    classes = sketches.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("node"))
    nodes = staged(sketches.withColumnRenamed("doc_id", "node").join(classes, ["node", "set_id"])
                   .select("node", "set_id", "signature", "bands").dropDuplicates(["node", "set_id"]))
    places = nodes.select("node", F.explode("bands").alias("bucket"))
    busy = places.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last").drop("last")
    members = staged(places.join(busy, "bucket"))
    signed = nodes.select("node", "signature")
    candidates = staged(members.select("node").distinct())
    texts = staged(docs.select(F.col(doc_id).cast("long").alias("node"), F.col(text).alias("text")).join(candidates, "node"))

    pairs = members.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    pairs = pairs.join(signed.select(F.col("node").alias("a"), F.col("signature").alias("sa")), "a") \
        .join(signed.select(F.col("node").alias("b"), F.col("signature").alias("sb")), "b") \
        .where(likely_similar(F.col("sa"), F.col("sb"), percent / 100)).select("a", "b").distinct()
    links = staged(confirm(trials_with_hubs(staged(pairs)), texts, words, percent))

    found = connected_components(links)
    labelled = members.join(found, "node", "left").join(
        found.select(F.col("node").alias("hub"), F.col("component").alias("hub_component")), "hub", "left") \
        .select("bucket", "node", F.coalesce("component", "node").alias("component"), F.coalesce("hub_component", "hub").alias("main"))
    apart = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    mixed_buckets = staged(labelled.join(apart.select("bucket"), "bucket", "left_semi").join(nodes.drop("set_id"), "node"))
    trials = staged(trials_across(mixed_buckets, percent / 100))
    links = links.union(staged(confirm(trials, texts, words, percent)))

    found = connected_components(links)
    groups = classes.join(found, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    return sketches.join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def distinct_documents(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the document with the smallest id stays, with all its columns.

    Of rows that repeat the id that stays, one is kept. Rows with a NULL id all stay.
    """
    gone = free_name(docs, "near_copy_id")
    copies = near_duplicates(docs, words, percent, doc_id, text).where("doc_id != component_id").select(F.col("doc_id").alias(gone)).distinct()
    left = docs.join(copies, F.col(doc_id) == F.col(gone), "left_anti")
    return left.where(F.col(doc_id).isNotNull()).dropDuplicates([doc_id]).union(left.where(F.col(doc_id).isNull()))


def document_groups(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    found = near_duplicates(read_table(spark, location, "documents"), words=4)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
