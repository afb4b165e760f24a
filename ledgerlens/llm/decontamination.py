"""Find benchmark passages in training documents with suffix arrays.

The words of a batch of documents form one shard. Its suffix array lists the places where a
match can start, sorted by the words that follow. Every suffix of every benchmark item is looked
up by binary search, which yields all places where its first ``WINDOW`` words occur verbatim.
An item with fewer words is looked up as a whole. A second suffix array, that of the benchmark,
tells how far a match goes on beyond its window.

The benchmark lies in block files in the shared folder. A task holds one block at a time and
searches a whole batch of documents for it, so neither the benchmark nor the training data has to
fit into memory.
"""

from __future__ import annotations

import functools
import pickle
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import cut_lineage, read_table, work_dir

WINDOW = 13
BLOCK_WORDS = 1_000_000
SHARD_BYTES = 4 << 20
RESULT = "n_words long, n_hit long, items array<long>, longest long, longest_at long"
# Lower-cases A to Z and turns every ASCII character that is neither a letter nor a digit into a blank.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists of bounded size."""
    text, start = text.translate(WORDS), 0
    while start < len(text):
        end = text.find(b" ", start + SHARD_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def suffix_array(ids: np.ndarray) -> np.ndarray:
    """The places of ``ids``, sorted by all that follows; each step doubles the length that is compared."""
    ranks, step = np.unique(ids, return_inverse=True)[1] + 1, 1
    while len(ids) and ranks.max() < len(ids):
        after = np.append(ranks[step:], np.zeros(min(step, len(ids)), ranks.dtype))
        ranks, step = np.unique(ranks * (len(ids) + 1) + after, return_inverse=True)[1] + 1, 2 * step
    return np.argsort(ranks)


class Block:
    """Some benchmark items, ready for lookups: a word list, the distinct windows by length and a suffix array."""

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int):
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for _, words in items for w in words}), 1)}
        self.window = window
        found: dict[int, dict[bytes, set[int]]] = {}
        for item, words in items:
            ids = np.array([self.vocabulary[w] for w in words], ">u4").tobytes()
            length = min(window, len(words))
            for at in range(len(words) - length + 1):
                found.setdefault(length, {}).setdefault(ids[4 * at:4 * (at + length)], set()).add(item)
        self.windows = {length: (sorted(keys), [sorted(keys[k]) for k in sorted(keys)]) for length, keys in found.items()}
        # Items end with a 0, which no word has, so that no match runs on into the next item.
        ids = np.array([i for _, words in items for i in (*map(self.vocabulary.get, words), 0)], ">u4")
        self.suffixes, self.content, self.most = suffix_array(ids), ids.tobytes(), max(len(words) for _, words in items)

    def matches(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[int]]]:
        """``length, places, items`` of all windows that occur in ``ids``, where 0 stands for words not in the block."""
        known = ids > 0
        after = np.append(np.flatnonzero(~known), len(ids))
        run = after[np.searchsorted(after, np.arange(len(ids)))] - np.arange(len(ids))
        places = np.flatnonzero(run >= min(self.windows))
        if not len(places):
            return
        steps = np.arange(self.window)
        ahead = np.append(ids, np.zeros(self.window, ids.dtype))[places[:, None] + steps]
        suffixes = np.where(steps < run[places][:, None], ahead, 0).astype(">u4").view(f"S{4 * self.window}").ravel()
        order = np.argsort(suffixes, kind="stable")
        places, suffixes = places[order], suffixes[order]
        for length, (keys, items) in self.windows.items():
            low = np.searchsorted(suffixes, np.array(keys, suffixes.dtype))
            high = np.searchsorted(suffixes, np.array([k.ljust(4 * self.window, b"\xff") for k in keys], suffixes.dtype), "right")
            for i in np.flatnonzero(high > low):
                yield length, np.sort(places[low[i]:high[i]]), items[i]


    def longest(self, ids: np.ndarray, places: np.ndarray) -> tuple[int, int]:
        """The length of the longest match that starts at one of ``places``, and the first place where it does.

        ``places`` are in ascending order and hold every place of ``ids`` where a full window matches. A
        match longer than the best so far ends with such a window too, so other places are passed over.
        """
        best, at, starts = 0, 0, set(places.tolist())
        words = ids.astype(">u4").tobytes()
        last = np.append(np.flatnonzero(np.diff(places) > 1), len(places) - 1)
        ends = places[last[np.searchsorted(last, np.arange(len(places)))]] + self.window
        for place, end in zip(places.tolist(), ends.tolist()):
            if best == self.most:
                break
            if best and place + best + 1 - self.window not in starts:
                continue
            own = words[4 * place:4 * min(end, place + self.most)]
            near = bisect_left(self.suffixes, own, key=lambda i: self.content[4 * i:4 * i + len(own)])
            for i in self.suffixes[max(near - 1, 0):near + 1]:
                other = self.content[4 * i:4 * i + len(own)]
                differ = np.frombuffer(own[:len(other)], ">u4") != np.frombuffer(other, ">u4")
                length = int(differ.argmax()) if differ.any() else len(differ)
                if length > best:
                    best, at = length, place
        return best, at


@functools.lru_cache(maxsize=1)
def load_block(folder: str, path: str) -> Block:
    with FileSystem.from_uri(folder)[0].open_input_stream(path) as file:
        return pickle.loads(file.read())


def write_blocks(benchmark: DataFrame, folder: str, item_id: str = "item_id", text: str = "text", window: int = WINDOW) -> list[str]:
    """Write the benchmark as block files of about ``BLOCK_WORDS`` words; returns their paths.

    Items without words or id are left out.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, list[bytes]]] = []
        size = 0

        def save() -> pa.RecordBatch:
            files, root = FileSystem.from_uri(folder)
            files.create_dir(root)
            path = f"{root}/{uuid.uuid4().hex}.block"
            with files.open_output_stream(path) as out:
                out.write(pickle.dumps(Block(held, window)))
            held.clear()
            return pa.RecordBatch.from_pydict({"path": [path]})

        for batch in batches:
            for item, body in zip(*(c.to_pylist() for c in batch.columns)):
                words = [w for part in words_of((body or "").encode()) for w in part]
                if words and item is not None:
                    held.append((item, words))
                    size += len(words)
                if size > BLOCK_WORDS:
                    yield save()
                    size = 0
        if held:
            yield save()

    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text"))
    return [row["path"] for row in cut_lineage(items.mapInArrow(write, "path string")).toLocalIterator()]


class Shard:
    """Some texts and what has been found in them so far."""

    def __init__(self, texts: list[str | None]):
        self.texts = [(t or "").encode() for t in texts]
        self.lengths = np.array([sum(map(len, words_of(t))) for t in self.texts], np.int64)
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        self.cover = np.zeros(int((self.lengths + 1).sum()) + 1, np.int32)
        self.items: list[set[int]] = [set() for _ in texts]
        self.longest = [(0, 0)] * len(texts)

    def look_up(self, block: Block) -> None:
        """Add what the texts hold of a block's items."""
        ids = np.zeros(len(self.cover) - 1, np.uint32)
        for start, text in zip(self.starts, self.texts):
            for words in words_of(text):
                ids[start:start + len(words)] = np.fromiter(map(block.vocabulary.get, words, repeat(0)), np.uint32, len(words))
                start += len(words)
        full = [np.zeros(0, np.int64)]
        for length, places, items in block.matches(ids):
            np.add.at(self.cover, places, 1)
            np.add.at(self.cover, places + length, -1)
            for doc, own in self.by_text(places):
                self.items[doc].update(items)
                if length < block.window:
                    self.extend(doc, length, int(own[0]))
            if length == block.window:
                full.append(places)
        for doc, own in self.by_text(np.unique(np.concatenate(full))):
            start = int(self.starts[doc])
            length, at = block.longest(ids[start:start + int(self.lengths[doc])], own - start)
            self.extend(doc, length, start + at)

    def by_text(self, places: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Ascending places by the text that they lie in."""
        docs = np.searchsorted(self.starts, places, "right") - 1
        edges = [0, *(np.flatnonzero(np.diff(docs)) + 1).tolist(), len(places)]
        for lo, hi in zip(edges, edges[1:]):
            if hi > lo:
                yield int(docs[lo]), places[lo:hi]

    def extend(self, doc: int, length: int, place: int) -> None:
        """Note a match if it is longer than the longest so far, or as long and earlier."""
        self.longest[doc] = max(self.longest[doc], (length, int(self.starts[doc]) - place))

    def rows(self) -> Iterator[tuple[int, int, list[int], int, int]]:
        """For every text: words, words inside an occurrence, items found, longest match and where it starts."""
        inside = np.append(0, np.cumsum(np.cumsum(self.cover) > 0))
        hit = inside[self.starts + self.lengths] - inside[self.starts]
        for n, h, items, (size, back) in zip(self.lengths.tolist(), hit.tolist(), self.items, self.longest):
            yield n, h, sorted(items), size, -back


def search(texts: pa.Array, blocks: Iterable[Block]) -> list[tuple[int, int, list[int], int, int]]:
    """What every text holds of the benchmark; see :meth:`Shard.rows`. Each block is loaded once for all texts."""
    shards, lo = [], 0
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(sizes, (sizes[lo - 1] if lo else 0) + SHARD_BYTES, "right")))
        shards.append(Shard(texts[lo:hi].to_pylist()))
        lo = hi
    for block in blocks if shards else ():
        for shard in shards:
            shard.look_up(block)
    return [row for shard in shards for row in shard.rows()]


def benchmark_hits(text: Column, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text",
                   window: int = WINDOW) -> Column:
    """A struct column with what of the benchmark a text holds.

    ``n_words`` and ``n_hit`` count its words and those inside an occurrence of a benchmark window,
    ``items`` lists the items found, ``longest`` and ``longest_at`` give the longest verbatim match
    with one item in words and its first word; of equally long ones the earliest counts. A NULL or empty text has no words. An empty benchmark hits nothing.
    """
    folder = work_dir(benchmark.sparkSession, "benchmark-blocks")
    folder = folder if "://" in folder else f"file://{folder}"
    paths = write_blocks(benchmark, folder, item_id, item_text, window)
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())),
                      ("longest", pa.int64()), ("longest_at", pa.int64())])

    def look(texts: pa.Array) -> pa.Array:
        rows = search(texts, (load_block(folder, p) for p in paths))
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], fields=list(kind)) \
            if rows else pa.array([], kind)

    return F.arrow_udf(look, RESULT)(text)


def is_contaminated(hits: Column, least_share: float = 0.05) -> Column:
    """Whether at least ``least_share`` of a text's words, and one at least, come from the benchmark."""
    return (hits["n_hit"] > 0) & (hits["n_hit"] >= F.lit(least_share) * hits["n_words"])


def clean_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text", least_share: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with all their columns."""
    return docs.where(~is_contaminated(benchmark_hits(F.col(text), benchmark), least_share))


def document_contamination(spark: SparkSession, location: str) -> DataFrame:
    """What every document holds of the benchmark items."""
    hits = F.col("hits")
    items = F.array_join(F.array_sort(hits["items"].cast("array<string>")), ",")
    found = read_table(spark, location, "documents").select(
        "doc_id", benchmark_hits(F.col("text"), read_table(spark, location, "benchmark")).alias("hits"))
    return found.select("doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"),
                        F.size(hits["items"]).cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
                        ((hits["n_hit"] > 0) & (20 * hits["n_hit"] >= hits["n_words"])).alias("contaminated"),
                        hits["longest"].alias("longest"), hits["longest_at"].alias("longest_at"))
