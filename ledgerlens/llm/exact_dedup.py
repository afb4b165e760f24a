"""Exact duplicates through an extendible-hash index on shared files.

Texts are equal when they are identical after lower-casing A to Z. Every task first merges the
copies that it reads itself, then one row per distinct text travels to the task that owns the
range of its hash. The owner merges copies by comparing their bytes, chains different texts of
one hash, and puts an entry for each text into an extendible-hash index: a directory of buckets,
where an overfull bucket splits by one more bit of the hash and the directory doubles when it has
no bit to spare. Each owner writes its index to a file that all executors can read. Then every
document finds its group by a lookup: the directory names the one bucket that can hold its text.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import LOWER, UPPER, cut_lineage, read_table, staged, work_dir

BUCKET_ENTRIES = 1024
MERGE_BYTES = 32 << 20
ENTRY = pa.schema([("digest", pa.binary(32)), ("keep_id", pa.int64()), ("group_size", pa.int64())])


class ExtendibleIndex:
    """Buckets of entries behind a directory that doubles as buckets split; keys have 64 bits."""

    def __init__(self, capacity: int = BUCKET_ENTRIES):
        self.capacity, self.depth = capacity, 0
        self.buckets: list[list[tuple[int, tuple]]] = [[]]
        self.depths = [0]
        self.directory = np.zeros(1, np.int64)

    def slot(self, key: int) -> int:
        return key >> (64 - self.depth) if self.depth else 0

    def add(self, key: int, entry: tuple) -> None:
        """Add an entry; entries of one key stay in one bucket, as a chain beyond its capacity if need be."""
        bucket = self.directory[self.slot(key)]
        self.buckets[bucket].append((key, entry))
        while len(self.buckets[bucket]) > self.capacity and any(k != key for k, _ in self.buckets[bucket]):
            self._split(bucket)
            bucket = self.directory[self.slot(key)]

    def _split(self, bucket: int) -> None:
        if self.depths[bucket] == self.depth:
            self.directory = np.repeat(self.directory, 2)
            self.depth += 1
        self.depths[bucket] += 1
        bit = 64 - self.depths[bucket]
        held = self.buckets[bucket]
        self.buckets[bucket] = [x for x in held if not x[0] >> bit & 1]
        self.buckets.append([x for x in held if x[0] >> bit & 1])
        self.depths.append(self.depths[bucket])
        slots = np.flatnonzero(self.directory == bucket)
        self.directory[slots[len(slots) // 2:]] = len(self.buckets) - 1

    def write(self, out) -> None:
        """An Arrow file with one record batch per bucket; its schema's metadata holds the directory."""
        schema = ENTRY.with_metadata({"directory": self.directory.astype("<i8").tobytes(), "depth": str(self.depth)})
        with pa.ipc.new_file(out, schema) as sink:
            for bucket in self.buckets:
                columns = zip(*(entry for _, entry in bucket)) if bucket else ((), (), ())
                sink.write_batch(pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, ENTRY.types)], schema=schema))


def place(digest: bytes, owners: int) -> tuple[int, int]:
    """The owner of a digest and its 64-bit key within the owner's range."""
    return divmod(int.from_bytes(digest[:8], "big") * owners, 1 << 64)


class IndexFile:
    """An open index file; keeps the bucket that was read last."""

    def __init__(self, file):
        self.file = pa.ipc.open_file(file)
        self.depth = int(self.file.schema.metadata[b"depth"])
        self.directory = np.frombuffer(self.file.schema.metadata[b"directory"], "<i8")
        self.bucket, self.entries = -1, {}

    def find(self, digest: bytes, owners: int) -> list[tuple[int | None, int]]:
        """``keep_id, group_size`` of every text with this digest; reads one bucket at most."""
        key = place(digest, owners)[1]
        bucket = int(self.directory[key >> (64 - self.depth) if self.depth else 0])
        if bucket != self.bucket:
            self.bucket, self.entries = bucket, {}
            for one, keep, size in zip(*(c.to_pylist() for c in self.file.get_batch(bucket).columns)):
                self.entries.setdefault(one, []).append((keep, size))
        return self.entries.get(digest, [])


def build_index(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text",
                capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of all texts under ``folder``; returns ``owner, path`` of its files.

    Of equal texts the largest id is kept. A NULL text counts as empty. Rows with a NULL id count
    in their group, whose ``keep_id`` is NULL only if it has no other.
    """
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = pa.schema([("owner", pa.int32()), ("digest", pa.binary()), ("text", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])
    fold = bytes.maketrans(UPPER.encode(), LOWER.encode())

    def rows(held: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*((place(d, owners)[0], d, t, *found) for (d, t), found in held.items())), merged.types)], schema=merged)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[bytes, bytes], list] = {}
        size = 0
        for batch in batches:
            for one, body in zip(batch[0], batch[1].cast(pa.binary())):
                one, body = one.as_py(), (body.as_py() or b"").translate(fold)
                found = held.setdefault((hashlib.sha256(body).digest(), body), [one, 0])
                size += len(body) + 200 if not found[1] else 0
                found[0] = one if found[0] is None or one is not None and one > found[0] else found[0]
                found[1] += 1
                if size > MERGE_BYTES:
                    yield rows(held)
                    held, size = {}, 0
        if held:
            yield rows(held)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, digest, chain, owner = ExtendibleIndex(capacity), None, {}, None

        def finish() -> None:
            for keep, size in chain.values():
                index.add(place(digest, owners)[1], (digest, keep, size))

        for batch in batches:
            for row in zip(*batch.columns):
                owner, one, body, keep, size = (x.as_py() for x in row)
                if one != digest:
                    finish()
                    digest, chain = one, {}
                before, count = chain.get(body, (None, 0))
                chain[body] = (max((x for x in (before, keep) if x is not None), default=None), count + size)
        if owner is not None:
            finish()
            files, root = FileSystem.from_uri(folder)
            files.create_dir(root)
            path = f"{root}/{uuid.uuid4().hex}.index"
            with files.open_output_stream(path) as out:
                index.write(out)
            yield pa.RecordBatch.from_pydict({"owner": [owner], "path": [path]})

    first = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        merge, "owner int, digest binary, text binary, keep_id long, group_size long")
    return cut_lineage(first.repartitionById(owners, F.col("owner")).sortWithinPartitions("digest")
                       .mapInArrow(own, "owner long, path string"))


def look_up(digests: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, digest, keep_id, group_size`` of each row of ``digests`` (``doc_id, digest``), from the index.

    Rows are dealt out in the order of their digests, and those of one text by id, so that a task
    reads neighbouring buckets once each and a large group of copies is shared by several tasks.
    There is one file per owner, and so at most as many paths as there are shuffle partitions.
    """
    owners = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = {row["owner"]: row["path"] for row in files.toLocalIterator()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = FileSystem.from_uri(folder)
        owner, index = None, None
        for batch in batches:
            found = []
            for digest in batch["digest"].to_pylist():
                if place(digest, owners)[0] != owner:
                    owner = place(digest, owners)[0]
                    index = IndexFile(store.open_input_file(paths[owner]))
                found.append(index.find(digest, owners)[0])
            keep, size = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keep, pa.int64()), pa.array(size, pa.int64())],
                                             ["doc_id", "digest", "keep_id", "group_size"])

    return digests.repartitionByRange("digest", "doc_id").sortWithinPartitions("digest") \
        .mapInArrow(search, "doc_id long, digest binary, keep_id long, group_size long")


def text_digest(text: str) -> Column:
    """The SHA-256 of a text after lower-casing A to Z, in hexadecimal digits; NULL counts as empty."""
    return F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), 256)


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: which document of equal text stays, how many there are, and whether this one stays.

    Rows that repeat both id and text can't be told apart: if that id stays, all of them are marked
    as kept. NULL counts as an empty text. An empty table gives no rows.
    """
    folder = work_dir(docs.sparkSession, "text-index")
    folder = folder if "://" in folder else f"file://{folder}"
    files = build_index(docs, folder, doc_id, text)
    digests = staged(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.unhex(text_digest(text)).alias("digest")))
    return look_up(digests, files, folder).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, location: str) -> DataFrame:
    """Exact copies among all documents."""
    return find_copies(read_table(spark, location, "documents"))
