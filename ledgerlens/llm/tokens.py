"""Token ids of documents in compact binary files: patched frame-of-reference blocks.

A file holds the ids of a run of documents in blocks of ``BLOCK`` ids. A block stores
its minimum and, for every id, the difference to it in as many bits as the ``PERCENTILE``
of its differences needs; larger differences follow in a list of exceptions. A footer
lists the documents, their lengths and where each block starts, so that any range of ids
can be read without the rest.

Layout, little-endian: blocks, footer, then the footer's length (8 bytes) and ``MAGIC``.
A block: minimum (4 bytes), width in bits (1), exceptions (2), packed differences, positions
of the exceptions (2 each), their differences (4 each).
"""

from __future__ import annotations

import functools
import io
import itertools
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerlens.llm.common import cut_lineage, read_table, work_dir

MAGIC = b"PFORIDS1"
BLOCK = 1024
PERCENTILE = 0.95
END_ID = 2
WRITE_IDS = 1 << 18
KNOWN_PIECES = 600_000
ENCODE_BYTES = 1 << 24


def gather(values: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``rows`` of ``values`` one after another, and where each ends; stretch i begins at ``starts[i]``."""
    first, length = starts[rows], starts[rows + 1] - starts[rows]
    ends = np.cumsum(length)
    return values[np.repeat(first - ends + length, length) + np.arange(length.sum())], ends


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece of text only once.

    Such a tokenizer never merges across the places where a text is cut here: before white
    space that follows other characters, after a lone line feed, and between a letter or digit
    and a full stop or comma. Pieces that are one word, one number or one run of signs go straight
    to the tokenizer's merges, others through its own cutting rules. Texts with zero bytes, and all
    texts of tokenizers of another kind, are encoded whole.
    """

    SPACE = r"\s\x0b\x{85}\pZ"
    ONE_RUN = rf"^ ?(\pL+|\pN+|[^{SPACE}\pL\pN]+)\z"
    # Byte-level vocabularies write bytes without a visible Latin-1 character as the code points from 256.
    WRITTEN = {b: b for b in range(256)} | {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        cutter = self.tokenizer.pre_tokenizer
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_piece = isinstance(cutter, ByteLevel) and cutter.use_regex and not cutter.add_prefix_space \
            and self.tokenizer.normalizer is None and all(re.fullmatch(r"[^\w\s.,]+\w+[^\w\s.,]+", x) for x in added)
        self.known = pa.array([], pa.string())
        self.ids, self.starts, self.uses = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Keep only the pieces that came up in several batches, or none if these are too many as well."""
        keep = np.flatnonzero(self.uses > 1)
        keep = keep if len(keep) < KNOWN_PIECES // 2 else keep[:0]
        self.known = self.known.take(pa.array(keep))
        self.ids, ends = gather(self.ids, self.starts, keep)
        self.starts, self.uses = np.append(0, ends), np.ones(len(keep), np.int64)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: pa.Array) -> None:
        pieces, runs = new.to_pylist(), pc.match_substring_regex(new, self.ONE_RUN).to_pylist()
        mixed = iter(self._whole([x for x, one in zip(pieces, runs) if not one]))
        merge = self.tokenizer.model.tokenize
        written = "\0".join(pieces).encode().decode("latin-1").translate(self.WRITTEN).split(chr(self.WRITTEN[0]))
        found = [[t.id for t in merge(x)] if one else next(mixed) for x, one in zip(written, runs)]
        self.known = pa.concat_arrays([self.known, new])
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(found), np.uint32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in found])])
        self.uses = np.append(self.uses, np.zeros(len(pieces), np.int64))

    def _cut(self, texts: pa.Array) -> pa.Array:
        """The texts with a zero byte at every cut."""
        cut = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n\0")
        runs = pc.match_substring_regex(texts, f"[{self.SPACE}][{self.SPACE}]")
        if pc.any(runs).as_py():
            careful = pc.replace_substring_regex(texts.filter(runs), f"([^{self.SPACE}])([{self.SPACE}])", "\\1\0\\2")
            cut = pc.replace_with_mask(cut, runs, careful)
        return pc.replace_substring_regex(cut, r"([\pL\pN])([.,])", "\\1\0\\2")

    def encode(self, texts: list[str | None] | pa.Array) -> list[np.ndarray]:
        """The ids of every text; NULL counts as empty."""
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        if not self.by_piece:
            return [np.array(x, np.uint32) for x in self._whole(texts.to_pylist())]
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        cut = pc.split_pattern(self._cut(texts), "\0")
        pieces = cut.flatten().dictionary_encode()
        found = pc.index_in(pieces.dictionary, value_set=self.known)
        new = pieces.dictionary.filter(found.is_null())
        at = pc.fill_null(found, -1).to_numpy().astype(np.int64)
        if len(new):
            at[at < 0] = np.arange(len(self.known), len(self.known) + len(new))
            self._learn(new)
        self.uses[at] += 1
        ids, ends = gather(self.ids, self.starts, at[pieces.indices.to_numpy()])
        stops = np.append(0, ends)[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
        out = [ids[a:b] for a, b in zip(stops, stops[1:])]
        for i in np.flatnonzero(pc.match_substring(texts, "\0").to_numpy(zero_copy_only=False)):
            out[i] = np.array(self._whole([texts[int(i)].as_py()])[0], np.uint32)
        return out


@functools.cache
def encoder_for(tokenizer_file: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so that later tasks know earlier pieces."""
    return PieceEncoder(tokenizer_file)


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """The blocks of ``ids``; the last one is filled up with its last id."""
    count = -(-len(ids) // BLOCK)
    rows = np.pad(ids.astype(np.uint32), (0, count * BLOCK - len(ids)), mode="edge").reshape(count, BLOCK)
    low = rows.min(axis=1)
    rest = rows - low[:, None]
    usual = np.partition(rest, int(PERCENTILE * BLOCK), axis=1)[:, int(PERCENTILE * BLOCK)]
    width = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.int64)
    blocks: list[bytes] = [b""] * count
    for bits in np.unique(width):
        which = np.flatnonzero(width == bits)
        part = rest[which]
        packed = np.packbits(((part[:, :, None] >> np.arange(bits, dtype=np.uint32)) & 1).astype(np.uint8).reshape(len(which), -1),
                             axis=1, bitorder="little")
        for i, row, data in zip(which, part, packed):
            over = np.flatnonzero(row >> np.uint32(bits)) if bits < 32 else np.zeros(0, np.int64)
            blocks[i] = b"".join((struct.pack("<IBH", low[i], bits, len(over)), data.tobytes(),
                                  over.astype("<u2").tobytes(), row[over].astype("<u4").tobytes()))
    return blocks


def unpack_block(data: bytes) -> np.ndarray:
    """The ids of one block."""
    low, bits, over = struct.unpack_from("<IBH", data)
    end = 7 + BLOCK * bits // 8
    flags = np.unpackbits(np.frombuffer(data, np.uint8, end - 7, 7), bitorder="little").reshape(BLOCK, bits)
    out = flags.astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32)) if bits else np.zeros(BLOCK, np.uint32)
    out[np.frombuffer(data, "<u2", over, end)] = np.frombuffer(data, "<u4", over, end + 2 * over)
    return out + np.uint32(low)


class IdWriter:
    """Writes the ids of documents, in the order in which they are added, to a binary stream."""

    def __init__(self, out):
        self.out, self.at, self.held, self.waiting = out, 0, [], 0
        self.documents: list[int | None] = []
        self.lengths: list[int] = []
        self.starts: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append(doc_id)
        self.lengths.append(len(ids))
        self.held.append(ids)
        self.waiting += len(ids)
        if self.waiting >= WRITE_IDS:
            self._write(self.waiting // BLOCK * BLOCK)

    def _write(self, count: int) -> None:
        ids = np.concatenate(self.held) if self.held else np.zeros(0, np.uint32)
        for lo in range(0, count, WRITE_IDS):
            for block in pack_blocks(ids[lo:min(lo + WRITE_IDS, count)]):
                self.starts.append(self.at)
                self.out.write(block)
                self.at += len(block)
        self.held, self.waiting = [ids[count:].copy()], len(ids) - count

    def close(self) -> int:
        """Write what is left and the footer; returns how many ids the file holds."""
        if self.waiting:
            self._write(self.waiting)
        footer = io.BytesIO()
        table = pa.table({"doc_id": pa.array(self.documents, pa.int64()), "length": pa.array(self.lengths, pa.int64())})
        starts = pa.table({"start": pa.array([*self.starts, self.at], pa.int64())})
        for part in (table, starts):
            with pa.ipc.new_stream(footer, part.schema) as sink:
                sink.write_table(part)
        self.out.write(footer.getvalue() + struct.pack("<Q", footer.tell()) + MAGIC)
        return sum(self.lengths)


class IdReader:
    """Reads documents' ids from a seekable file that :class:`IdWriter` wrote."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        file.seek(size - 16)
        length, magic = struct.unpack("<Q8s", file.read(16))
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        file.seek(size - 16 - length)
        footer = io.BytesIO(file.read(length))
        documents = pa.ipc.open_stream(footer).read_all()
        self.documents = documents["doc_id"].to_pylist()
        self.lengths = documents["length"].to_numpy()
        self.starts = pa.ipc.open_stream(footer).read_all()["start"].to_numpy()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions ``start`` to ``stop`` of the file; only their blocks are read."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, -(-stop // BLOCK)
        self.file.seek(self.starts[first])
        data = self.file.read(self.starts[last] - self.starts[first])
        at = self.starts[first:last + 1] - self.starts[first]
        ids = np.concatenate([unpack_block(data[a:b]) for a, b in zip(at, at[1:])])
        return ids[start - first * BLOCK:stop - first * BLOCK]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, doc_id: str = "doc_id", text: str = "text",
                      end_id: int = END_ID) -> DataFrame:
    """Encode all documents in ascending order of their ids into files under ``folder``.

    Returns one row a file: ``part`` (its place in the order), ``path`` and ``n_ids``. A task that
    is repeated writes a new file and the rows name the file of the attempt that counts. A NULL
    text is an empty one, which leaves just the end id. NULL document ids come first.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, path = encoder_for(tokenizer_file), None, ""
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
            parts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // ENCODE_BYTES, prepend=-1))
            for lo, hi in zip(parts, [*parts[1:], batch.num_rows]):
                ids, texts = batch.slice(lo, hi - lo).columns
                if out is None:
                    files, root = FileSystem.from_uri(folder)
                    files.create_dir(root)
                    path = f"{root}/{uuid.uuid4().hex}.ids"
                    out = files.open_output_stream(path)
                    writer = IdWriter(out)
                for one, found in zip(ids.to_pylist(), encoder.encode(texts)):
                    writer.add(one, np.append(found, np.uint32(end_id)))
        if out is not None:
            count = writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [path], "n_ids": [count]})

    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return cut_lineage(ordered.mapInArrow(write, "part long, path string, n_ids long"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files that ``files`` lists.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the CRC-32 of the document's
    ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(row["path"]) as file:
                    reader = IdReader(file)
                    ends = np.cumsum(reader.lengths)
                    sums, at = np.zeros(len(ends), np.int64), 0
                    for lo in range(0, int(ends[-1]), WRITE_IDS):
                        data = memoryview(reader.ids(lo, min(lo + WRITE_IDS, int(ends[-1]))).astype("<u4")).cast("B")
                        done = lo
                        while done < lo + len(data) // 4:
                            stop = min(int(ends[at]), lo + len(data) // 4)
                            sums[at] = zlib.crc32(data[4 * (done - lo):4 * (stop - lo)], int(sums[at]))
                            done = stop
                            at += stop == ends[at]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(reader.documents, pa.int64()), pa.array(row["start"] + ends - reader.lengths),
                         pa.array(reader.lengths), pa.array(sums)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = F.sum("n_ids").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    placed = files.select("part", "path", F.coalesce(before, F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to binary files and read back where each lies.

    The tokenizer file is looked up in ``tokenizer_dir`` or the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = work_dir(spark, "token-ids")
    folder = folder if "://" in folder else f"file://{folder}"
    return read_token_files(write_token_files(read_table(spark, location, "documents"), tokenizer, folder), folder)
