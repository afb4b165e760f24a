"""Fixed phrases of each language, found by counting hashes before texts.

Most phrases of a corpus are rare, and sending their texts to be counted would take several times the
space of the corpus. A first pass therefore only adds up how often each of 2^32 hash slots occurs, at two
bytes an occurrence. A phrase can only be frequent if its slot is, so a second pass counts the texts of
the phrases in frequent slots alone. Phrases that share a slot make a task count a few needlessly; none
is lost.

Slots that are frequent in a sample of the documents are so in all of them and needn't be sent again.
The sample only saves work, it never decides the result. Frequent slots travel as a bit filter of fixed size.

In much text most frequent phrases are common words that meet by chance, and every task would send its
own count of each. A phrase can't score more than its first or last word allows, so a large language counts
phrases between less common words first, then only those that their scores depend on. Where that leaves
the last rank open, all frequent phrases are counted.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerlens.llm.common import read_table, staged
from ledgerlens.llm.near_dedup import mixed

LONGEST = 5
FILTER_BITS = 1 << 26
SAMPLE_SHARE = 1 / 8
CHUNK_WORDS = 500_000
# Slots are added up in groups of 64 blocks; a block has 2^16 slots, so that two bytes tell a slot within its block.
GROUPS, BLOCKS, BLOCK_BITS = 1 << 10, 1 << 6, 16
POOLED_SLOTS = 4_000_000
HELD_PHRASES = 500_000
PIECE_BYTES = 4 << 20
# Languages with fewer words have few frequent phrases, which are counted at once.
LARGE_LANGUAGE = 10_000_000
# A word is only taken for common if it makes up at least this share of the words.
COMMON_SHARE = 1e-4
# Lower-cases A to Z and turns tabs into blanks. The byte of "A" is then free to mark where a piece of text ends.
WORDS = bytes(65 if chr(c) in ".,;:!?\n\v\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
STEP = np.uint64(0x9E3779B97F4A7C15)


def words_and_ends(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded size, with ``b"A"`` between the pieces that punctuation separates."""
    text, start = text.translate(WORDS), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].replace(b"A", b" A ").split()
        start = end


def has_bit(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of ``places`` are set in a packed filter."""
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


# Tells which phrases to count from their number of words, their places in a chunk and their hashes.
Wanted = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


class Chunk:
    """The words of some documents of one language as numbers, 0 where a piece ends, with a hash of each word.

    Phrases that start at ``stop`` or later belong to the next chunk.
    """

    def __init__(self, lang: str, words: list[bytes], stop: int):
        names: defaultdict[bytes, int] = defaultdict(lambda: len(names))
        names[b"A"]
        self.lang, self.stop = lang, stop
        self.ids = np.fromiter(map(names.__getitem__, words), np.int64, len(words))
        self.ids = np.concatenate([self.ids, np.zeros(LONGEST, np.int64)])
        self.names = list(names)
        seed = zlib.crc32(lang.encode())
        self.hashes = np.fromiter((zlib.crc32(w, seed) for w in self.names), np.uint64, len(self.names))[self.ids]

    def phrases(self, frequent: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each number of words from 1: where phrases start, in the words of the next chunk too, and their hashes.

        With a filter ``frequent``, only phrases that it has, as well as all phrases inside them.
        """
        at = np.flatnonzero(self.ids)
        slots = mixed(self.hashes[at])
        for length in range(1, LONGEST + 1):
            if frequent is not None:
                inside = has_bit(frequent, slots % np.uint64(FILTER_BITS))
                at, slots = at[inside], slots[inside]
            yield at, slots
            # A longer phrase starts with one phrase and ends with the next.
            goes_on = at[1:] == at[:-1] + 1
            at, slots = at[:-1][goes_on], slots[:-1][goes_on]
            slots = mixed(slots * STEP + self.hashes[at + length])

    def tally(self, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """One place of each distinct phrase that starts at ``at``, and how often it occurs there."""
        key = self.ids[at]
        for step in range(1, length):
            key = np.unique(key, return_inverse=True)[1] << 32 | self.ids[at + step]
        _, first, counts = np.unique(key, return_index=True, return_counts=True)
        return first, counts

    def among(self, words: frozenset[bytes]) -> np.ndarray:
        """Which words of the text are in ``words``."""
        return np.fromiter(map(words.__contains__, self.names), bool, len(self.names))[self.ids]

    def counts(self, frequent: np.ndarray, wanted: Wanted) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """The ``wanted`` phrases that ``frequent`` has with their counts, and the number of words as the count of an empty phrase."""
        yield [b""], np.array([np.count_nonzero(self.ids[:self.stop])])
        for length, (at, slots) in enumerate(self.phrases(frequent), 1):
            at = at[wanted(length, at, slots) & (at < self.stop)]
            if len(at):
                first, counts = self.tally(at, length)
                words = [map(self.names.__getitem__, self.ids[at[first] + step].tolist()) for step in range(length)]
                yield list(map(b" ".join, zip(*words))), counts


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """The documents (``lang, text``) of a task in chunks of about half a million words, however long a text is."""
    held: defaultdict[str, list[bytes]] = defaultdict(list)
    waiting = 0

    def close(unfinished: str | None = None) -> Iterator[Chunk]:
        """All that is held; phrases that start in the last words of an unfinished text are left for later."""
        for lang, words in held.items():
            stop = len(words) - (LONGEST - 1 if lang == unfinished else 0)
            yield Chunk(lang, words, stop)
            held[lang] = words[stop:]

    for batch in batches:
        for lang, body in zip(batch["lang"].to_pylist(), batch["text"]):
            for part in words_and_ends(body.as_py() or b""):
                held[lang] += part
                waiting += len(part)
                if waiting > CHUNK_WORDS and len(held[lang]) > LONGEST:
                    yield from close(lang)
                    waiting = 0
            held[lang].append(b"A")
    yield from close()


def packed_slots(slots: np.ndarray, least: int) -> pa.RecordBatch:
    """Slots by group: how many lie in each of its blocks, and their places there. More than ``least`` of a slot tell nothing new."""
    slots = np.sort(slots)
    slots = np.concatenate([slots[:least], slots[least:][slots[least:] != slots[:-least]]])
    sizes = np.bincount(slots >> BLOCK_BITS, minlength=GROUPS * BLOCKS).astype("<i4").reshape(GROUPS, BLOCKS)
    places = np.split(slots.astype("<u2"), sizes.sum(axis=1).cumsum()[:-1])
    some = [g for g in range(GROUPS) if len(places[g])]
    return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array([sizes[g].tobytes() for g in some], pa.binary()),
                                       pa.array([places[g].tobytes() for g in some], pa.binary())], ["group", "sizes", "places"])


def frequent_slots(docs: DataFrame, least: int, known: np.ndarray) -> np.ndarray:
    """``known`` with the slots added that phrases of ``docs`` (``lang, text``) hit at least ``least`` times, as a packed filter."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool: list[np.ndarray] = []
        for chunk in chunks(batches):
            for at, slots in chunk.phrases():
                slots = slots[:np.searchsorted(at, chunk.stop)]
                pool.append(slots[~has_bit(known, slots % np.uint64(FILTER_BITS))].astype(np.uint32))
            if sum(map(len, pool)) > POOLED_SLOTS:
                yield packed_slots(np.concatenate(pool), least)
                pool = []
        if pool:
            yield packed_slots(np.concatenate(pool), least)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, current = np.zeros(BLOCKS << BLOCK_BITS, np.int32), None
        starts = np.arange(BLOCKS) << BLOCK_BITS

        def found() -> pa.RecordBatch:
            slots = np.flatnonzero(counts >= least) + (current or 0) * len(counts)
            return pa.RecordBatch.from_arrays([pa.array(slots % FILTER_BITS, pa.int64())], ["slot"])

        for batch in batches:
            for group, sizes, places in zip(batch["group"].to_pylist(), batch["sizes"], batch["places"]):
                if group != current:
                    yield found()
                    counts[:], current = 0, group
                np.add.at(counts, np.repeat(starts, np.frombuffer(sizes.as_py(), "<i4")) + np.frombuffer(places.as_py(), "<u2"), 1)
        yield found()

    return known | bit_filter(binary_texts(docs).mapInArrow(scatter, "group int, sizes binary, places binary")
                              .repartition("group").sortWithinPartitions("group").mapInArrow(add_up, "slot long"))


def binary_texts(docs: DataFrame) -> DataFrame:
    return docs.select("lang", F.col("text").cast("binary").alias("text"))


def bit_filter(slots: DataFrame) -> np.ndarray:
    """``slots`` as a packed filter; Spark merges them first, so its size doesn't depend on their number."""
    cells = slots.groupBy(F.shiftright("slot", 5).alias("cell")) \
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 31 AS INT)))").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 32, "<u4")
    out[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return out.view(np.uint8)


def common_words(sample: DataFrame, least: int) -> DataFrame:
    """``lang, phrase``: words of large languages so common that two of them can meet ``least`` times by chance, judged by a sample."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            counts = np.bincount(chunk.ids[:chunk.stop], minlength=len(chunk.names))
            counts[0] = 0
            often = np.flatnonzero(counts > COMMON_SHARE * counts.sum())
            words = pa.array([b"", *map(chunk.names.__getitem__, often.tolist())], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([chunk.lang] * len(words)), words, pa.array([counts.sum(), *counts[often]], pa.int64())],
                                             ["lang", "phrase", "count"])

    counts = staged(binary_texts(sample).mapInArrow(tally, "lang string, phrase string, count long")
                    .groupBy("lang", "phrase").agg((F.sum("count") / SAMPLE_SHARE).alias("count")))
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n")).where(F.col("n") >= LARGE_LANGUAGE)
    return staged(counts.where("phrase != ''").join(totals, "lang")
                  .where(F.col("count") >= F.greatest(F.sqrt(F.col("n") * least), F.col("n") * COMMON_SHARE)).select("lang", "phrase"))


def between_uncommon(common: dict[str, frozenset[bytes]]) -> Callable[[Chunk], Wanted]:
    """Phrases that neither start nor end with a common word; in languages without common words, all phrases and words."""
    def choose(chunk: Chunk) -> Wanted:
        if chunk.lang not in common:
            return lambda length, at, slots: np.ones(len(at), bool)
        usual = chunk.among(common[chunk.lang])
        return lambda length, at, slots: ~(usual[at] | usual[at + length - 1]) & (length > 1)
    return choose


def around(found: DataFrame, common: dict[str, frozenset[bytes]]) -> Callable[[Chunk], Wanted]:
    """The phrases ``found`` (``lang, phrase``), their beginnings and ends, all that are one word longer, and the common words."""
    def slots_of(whole: bool) -> np.ndarray:
        def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                for length, (at, slots) in enumerate(chunk.phrases(), 1):
                    first, last = chunk.ids[at - 1] == 0, chunk.ids[at + length] == 0
                    slots = slots[(first & last if whole else first | last) & (at < chunk.stop)]
                    yield pa.RecordBatch.from_arrays([pa.array((slots % np.uint64(FILTER_BITS)).astype(np.int64))], ["slot"])
        return bit_filter(binary_texts(found.withColumnRenamed("phrase", "text")).mapInArrow(slots, "slot long"))

    phrases, parts = slots_of(True), slots_of(False)

    def choose(chunk: Chunk) -> Wanted:
        usual, shorter = chunk.among(common[chunk.lang]), np.zeros(len(chunk.ids) + 1, bool)

        def wanted(length: int, at: np.ndarray, slots: np.ndarray) -> np.ndarray:
            places = slots % np.uint64(FILTER_BITS)
            chosen = shorter[at] | shorter[at + 1] | has_bit(parts, places) | (usual[at] & (length == 1))
            shorter[:] = False
            shorter[at] = has_bit(phrases, places)
            return chosen
        return wanted
    return choose


def count_phrases(docs: DataFrame, frequent: np.ndarray, choose: Callable[[Chunk], Wanted]) -> DataFrame:
    """``lang, phrase, count``: exact counts, in all of ``docs`` (``lang, text``), of the chosen phrases that the filter ``frequent`` has.

    Frequent phrases recur in every chunk, so a task merges the counts of its chunks until it holds half a million phrases.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, defaultdict[bytes, int]] = defaultdict(lambda: defaultdict(int))

        def close() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                phrases = pa.array(counts.keys(), pa.binary()).cast(pa.string())
                yield from pa.table({"lang": [lang] * len(counts), "phrase": phrases, "count": pa.array(counts.values(), pa.int64())}
                                    ).to_batches(max_chunksize=50_000)
            held.clear()

        for chunk in chunks(batches):
            own = held[chunk.lang]
            for phrases, counts in chunk.counts(frequent, choose(chunk)):
                for phrase, n in zip(phrases, counts.tolist()):
                    own[phrase] += n
            if sum(map(len, held.values())) > HELD_PHRASES:
                yield from close()
        yield from close()

    return binary_texts(docs).mapInArrow(count, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def frequent_phrases(docs: DataFrame, frequent: np.ndarray, least: int, choose: Callable[[Chunk], Wanted]) -> DataFrame:
    """``lang, phrase, count, n_words`` of all chosen phrases with at least ``least`` occurrences, and each language's word total.

    The total is a row with ``n_words`` 0.
    """
    return staged(count_phrases(docs, frequent, choose).where((F.col("count") >= least) | (F.col("phrase") == ""))
                  .withColumn("n_words", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))))


def strongest(known: DataFrame, candidates: DataFrame, top: int) -> DataFrame:
    """The ``top`` of ``candidates`` in each language; ``known`` has them, their parts and what is one word longer."""
    phrases = known.where("n_words > 0").select("lang", "phrase", "count")
    candidates = candidates.where("n_words > 1").select("lang", "phrase", "n_words", F.col("count").alias("a"))
    words = F.split("phrase", " ")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("head"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("n_words") - F.col("cut")), " ").alias("tail"))
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l")), ["lang", "head"]) \
        .join(phrases.select("lang", F.col("phrase").alias("tail"), F.col("count").alias("r")), ["lang", "tail"]) \
        .join(known.where("n_words = 0").select("lang", F.col("count").alias("n")), "lang")
    score = F.expr("(1000 * cast(a as decimal(18)) * cast(n as decimal(15))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    # Inside a longer phrase of equal count, each phrase between the two has that count as well: one word more is enough to look at.
    inner = known.where("n_words > 2").select("lang", F.col("count").alias("a"), F.explode(F.array(
        F.array_join(F.slice(words, F.lit(1), F.col("n_words") - 1), " "), F.array_join(F.slice(words, F.lit(2), F.col("n_words") - 1), " "))).alias("phrase"))
    kept = scored.join(inner, ["lang", "phrase", "a"], "left_anti")
    order = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return kept.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score").withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, lang: str = "lang", text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The ``top`` phrases of two to five words of each language whose parts occur together far more often than by chance.

    A phrase of ``a`` occurrences among ``n`` words is cut in two parts with ``l`` and ``r`` occurrences;
    its score is the lowest of 1000 * a * n / (l * r) over all cuts, rounded down, the first cut on a tie.
    Phrases never cross punctuation or line ends. One that always occurs inside the same longer phrase is
    left out. Ranks go by score, then ``a``, then the phrase in byte order.

    A NULL text is empty, a NULL language is ``und``. Every row counts, repeated ones too. An empty
    table gives no rows.
    """
    docs = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"), F.xxhash64(F.lit("sample"), doc_id).alias("draw"))
    sample = docs.where(F.pmod("draw", F.lit(1000)) < int(1000 * SAMPLE_SHARE))
    frequent = frequent_slots(docs, least, frequent_slots(sample, least, np.zeros(FILTER_BITS // 8, np.uint8)))
    usual = common_words(sample, least)
    common = {r.lang: frozenset(w.encode() for w in r.words) for r in usual.groupBy("lang").agg(F.collect_list("phrase").alias("words")).collect()}
    found = frequent_phrases(docs, frequent, least, between_uncommon(common))
    if not common:
        return strongest(found, found, top)

    large = F.col("lang").isin(list(common))
    between = found.where(large & (F.col("n_words") > 1))
    known = frequent_phrases(docs.where(large), frequent, least, around(between, common))
    best = staged(strongest(known, between, top))
    # A phrase that starts or ends with a word of f occurrences scores at most 1000 * n / f: ranks above that are final.
    limits = known.join(usual, ["lang", "phrase"], "left_semi").groupBy("lang").agg(F.min("count").alias("f"))
    final = [r.lang for r in best.where(F.col("rank") == top).join(limits, "lang", "left")
             .where(F.col("f").isNull() | F.expr("score > 1000 * cast(n as decimal(18)) div f")).select("lang").collect()]
    rest = [lang for lang in common if lang not in final]
    small = found.where(~large)
    if rest:
        small = small.unionByName(frequent_phrases(docs.where(F.col("lang").isin(rest)), frequent, least, between_uncommon({})))
    return best.where(F.col("lang").isin(final)).unionByName(strongest(small, small, top))


def document_phrases(spark: SparkSession, location: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(read_table(spark, location, "documents"))
