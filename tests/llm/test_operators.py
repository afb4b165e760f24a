"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm import (components, decontamination, exact_dedup, fixity, language, mixing, near_dedup, quality, sharding,
                            tokens, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, shard string, mix string, near_copy_id long"


def make(spark, rows):
    """Documents with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, "xx", s, "own", "own", 5) for i, t, s in rows], SCHEMA)


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=4)) for _ in range(words)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    base = prose(1, 200)
    rows = [(1, " ".join(base), "a"), (2, " ".join(base).upper(), "a"), (3, " ".join(base[:190]), None), (4, None, "a"), (5, "", "b"),
            (6, "one two", "b"), (7, " ".join(prose(2, 30_000)), "b"), (8, " ".join(base[:100] + prose(3, 100)), "b"),
            (9, "!?", "c"), (9, "!?", "c"), (None, "no id", "c")]
    return make(spark, rows)


def test_shards_grow_without_moving_keys(spark):
    ids = spark.range(3000)
    found = ids.select(*[sharding.jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 16, 17, 90)]).toPandas()
    assert (found.s1 == 0).all() and found.s90.between(0, 89).all()
    moved = found[found.s16 != found.s17]
    assert (moved.s17 == 16).all() and 100 < len(moved) < 260


def test_manifest_numbers_every_row(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", 1)
    found = sharding.shard_manifest(odd_docs, 2).toPandas()
    assert len(found) == 11
    for _, part in found.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    assert found[found.doc_id == 4][["size", "text_crc32"]].values.tolist() == [[1, 0]]
    assert sharding.shard_manifest(odd_docs.limit(0), 2).count() == 0
    assert dict(sharding.assign_shards(odd_docs, 2).dtypes)["shard"] == "int"


def jump(key: int, shards: int) -> int:
    """The shard of a key, jump by jump."""
    at, ahead, step = -1, 0, 0
    while ahead < shards:
        at, step = ahead, step + 1
        seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
        ahead = int((at + 1) * (1 << 31) / ((xxhash.xxh64_intdigest(step.to_bytes(4, "little"), seed) >> 33) + 1))
    return at


@pytest.mark.parametrize("shards", [1, 2, 16, 17, 90])
def test_shards_equal_jumps_one_by_one(spark, shards):
    keys = [-5, 0, 1, 2**62, -(2**63), *range(10, 400)]
    found = spark.createDataFrame([(k,) for k in keys], "k long").select("k", sharding.jump_shard(F.col("k"), shards).alias("s")).collect()
    assert {r.k: r.s for r in found} == {k: jump(k, shards) for k in keys}


def water_levels(sizes: dict, weights: tuple, most: float) -> dict:
    """Targets by sharing out what is left again and again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: dict = {}
    while True:
        rest = [s for s in names if s not in full]
        left = sum(sizes.values()) - sum(full.values())
        shares = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = [s for s in rest if shares[s] > most * sizes[s]]
        if not above:
            return full | shares
        full |= {s: most * sizes[s] for s in above}


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    draw = random.Random(seed)
    sizes = {s: draw.choice([1, 10, 100, 5000, 90_000]) for s in ["a", "b", "é", "Z", "", None, "zz", "c"][seed:]}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(table, mixing.WEIGHT_CYCLE, 3.0).collect()}
    assert found == pytest.approx(water_levels(sizes, mixing.WEIGHT_CYCLE, 3.0))


def test_mix_meets_capped_targets(spark):
    docs = make(spark, [(i, " ".join(["w"] * (i % 7)), s) for i, s in enumerate(["a"] * 20 + ["b"] * 300 + [None] * 100)])
    plan = mixing.plan_mix(docs).select("source", "mix.*").toPandas()
    sizes = plan.groupby("source", dropna=False)["size"].sum().to_dict()
    total = sum(sizes.values())
    cap = 3 * sizes["a"]
    targets = {"a": cap, "b": (total - cap) * 2 / 3}
    for source, target in targets.items():
        part = plan[plan.source == source]
        assert part.target.iloc[0] == pytest.approx(target)
        taken = part.repeats * part["size"] + part.part
        assert taken.sum() == pytest.approx(target, abs=2) and (taken <= 3 * part["size"]).all()
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.where("source = 'a'").count() > 50
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_copies_by_bytes(spark, odd_docs):
    found = {r.doc_id: r for r in exact_dedup.find_copies(odd_docs).collect()}
    assert (found[1].keep_id, found[1].group_size, found[1].kept, found[2].kept) == (2, 2, False, True)
    assert found[4].keep_id == 5 and found[9].group_size == 2 and found[None].kept
    assert exact_dedup.find_copies(odd_docs.limit(0)).count() == 0


def test_copies_equal_grouping_in_memory(spark, odd_docs, monkeypatch):
    """Half of the rows are copies of one text; buckets hold few entries, so that they split often."""
    draw = random.Random(3)
    texts = [draw.choice(["same old text", "SAME old text", f"Text {draw.randrange(400)}", f"straße É{i}", f"strasse é{i % 9}"]) for i in range(1500)]
    docs = odd_docs.union(make(spark, [(1000 + i, t, "s") for i, t in enumerate(texts)]))
    groups: dict[str, list] = {}
    lower = str.maketrans(exact_dedup.UPPER, exact_dedup.LOWER)
    for r in docs.collect():
        groups.setdefault((r.text or "").translate(lower), []).append(r.doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    monkeypatch.setattr(exact_dedup.build_index, "__defaults__", ("doc_id", "text", 4))
    found = [tuple(r) for r in exact_dedup.find_copies(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_index_splits_and_chains():
    index = exact_dedup.ExtendibleIndex(capacity=2)
    digests = [bytes([i * 7 % 256]) + bytes(31) for i in range(60)] + [bytes(32)] * 5
    for i, digest in enumerate(digests):
        index.add(exact_dedup.place(digest, 1)[1], (digest, i, 1))
    assert len(index.directory) == 1 << index.depth and index.depth >= 5
    out = io.BytesIO()
    index.write(pa.PythonFile(out, "w"))
    file = exact_dedup.IndexFile(pa.BufferReader(out.getvalue()))
    for digest in set(digests):
        assert sorted(file.find(digest, 1)) == [(i, 1) for i, d in enumerate(digests) if d == digest]
    assert file.find(b"\xff" * 32, 1) == []


@pytest.mark.parametrize("ids", [[], [5], [7] * 3000, list(range(5000)), [0, 2**32 - 1] * 900])
def test_id_files_round_trip(ids):
    out, ids = io.BytesIO(), np.array(ids, np.uint32)
    writer = tokens.IdWriter(out)
    writer.add(1, ids[:10])
    writer.add(None, ids[10:])
    assert writer.close() == len(ids)
    reader = tokens.IdReader(pa.BufferReader(out.getvalue()))
    assert reader.documents == [1, None]
    assert (reader.ids(0, len(ids)) == ids).all() and (reader.ids(3, min(2000, len(ids))) == ids[3:2000]).all()


def test_pieces_encode_like_whole_texts():
    encoder = tokens.encoder_for(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", " ", "It's a.b, c..d  e\n\n f\t.", "x   y", "né 12,5%, don't<|endoftext|>!", "a \n", " ,a .b", "...and 3.14."]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def benchmark_matches(words: list[bytes], items: list[tuple[int, list[bytes]]], window: int) -> tuple:
    """What a text holds of the items, by comparing all places with all places."""
    covered, seen, longest = set(), set(), (0, 0)
    for item, own in items:
        size = min(window, len(own))
        for at in range(len(own) - size + 1):
            for place in range(len(words) - size + 1):
                if words[place:place + size] == own[at:at + size]:
                    covered.update(range(place, place + size))
                    seen.add(item)
                    while words[place:place + size + 1] == own[at:at + size + 1] and place + size < len(words) and at + size < len(own):
                        size += 1
                    longest = max(longest, (size, -place))
                    size = min(window, len(own))
    return len(words), len(covered), sorted(seen), longest[0], -longest[1]


@pytest.mark.parametrize("seed", range(12))
def test_benchmark_windows_by_brute_force(seed, monkeypatch):
    """Made-up texts of few letters, so that items repeat within themselves and in each other."""
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 150)
    draw = random.Random(seed)
    items = [(i, "".join(draw.choices("ab" if i % 3 else "a", k=n)).replace("", " ").encode().split()) for i, n in enumerate((1, 14, 20, 6, 5, 60))]
    items = items[seed % 2:]
    copied = b" ".join(items[-1][1][7:50]).decode()
    texts = ["".join(draw.choices("abc", k=n)).replace("", " ") for n in (0, 2, 60, 200)] + [None, "a " * 90, "A-" * 7, f"{copied} c {copied} b"]
    blocks = [decontamination.Block(items[:3], 5), decontamination.Block(items[3:], 5)]
    for text, found in zip(texts, decontamination.search(pa.array(texts), blocks)):
        words = [w for part in decontamination.words_of((text or "").encode()) for w in part]
        assert found == benchmark_matches(words, items, 5), text


def test_clean_documents_keep_their_rows(spark, odd_docs):
    bench = spark.createDataFrame([(1, " ".join(prose(1, 20))), (2, None), (None, "x")], "item_id long, text string")
    kept = decontamination.clean_documents(odd_docs, bench)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {4, 5, 6, 7, 9, None}
    assert decontamination.clean_documents(odd_docs, bench.limit(0)).count() == 11


def test_near_copies_by_brute_force(spark, odd_docs):
    base = prose(9, 120)
    near = [(100 + i, " ".join(base[:i] + ["zz"] + base[i + 1:]), "s") for i in range(0, 120, 4)]
    docs = odd_docs.union(make(spark, near)).cache()
    rows = [(r.doc_id, set(near_dedup.shingle_set(r.text, 5).tolist())) for r in docs.collect() if r.doc_id is not None]
    name = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    name[i] = name[j] = min(name[i], name[j])
    found = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == name | {None: None}
    kept = near_dedup.distinct_documents(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(name.values())) + 1
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (7, None), (60, 60)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {**{i: 1 for i in range(1, 31)}, 40: 40, 50: 40}


def test_models_on_held_out_documents(spark):
    draw = random.Random(6)
    rows, labels = [], []
    for i in range(400):
        lang, bad, rude = ("north", "south")[i % 2], i % 5 == 0, i % 7 == 0
        words = ["".join(draw.choices("aeklmn" if lang == "north" else "orstuv", k=5)) for _ in range(40)]
        words = words[:4] * 10 if bad else words
        rows.append((i, " ".join([*words, "vilething"] if rude else words), lang))
        labels.append((i, int(not bad), int(rude)))
    docs = spark.createDataFrame([*rows, (1000, None, None), (1001, "...", "north")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([*labels, (None, 1, 1), (1000, None, None)], "doc_id long, quality int, toxic int")
    scored = docs.select("doc_id", "lang", language.language_of(F.col("text"), language.fit_languages(docs)).alias("found"),
                         quality.quality_score(F.col("text"), quality.fit_quality(docs, labels)).alias("good"),
                         toxicity.toxicity_score(F.col("text"), toxicity.fit_toxicity(docs, labels)).alias("rude")).toPandas()
    odd, plain = scored[scored.doc_id >= 1000], scored[scored.doc_id < 1000]
    assert [x["lang"] for x in odd.found] == ["und", "und"] and odd[["good", "rude"]].notna().all(axis=None)
    assert (plain.lang == [x["lang"] for x in plain.found]).mean() > 0.97
    assert ((plain.good >= 0.5) == (plain.doc_id % 5 != 0)).mean() > 0.95
    assert ((plain.rude >= 0.5) == (plain.doc_id % 7 == 0)).mean() > 0.97


def test_insult_counts_more_beside_a_group_name():
    """Made-up texts in which an insult is toxic only beside the name of one of 20 groups."""
    draw = random.Random(4)
    common = ["".join(draw.choices("aeklmnrst", k=5)) for _ in range(2000)]
    groups = ["".join(draw.choices("bcdfgh", k=4)) + "folk" for _ in range(20)]
    texts, toxic = [], []
    for _ in range(5000):
        insult, group = draw.random() < 0.4, draw.random() < 0.4
        texts.append(" ".join(draw.choices(common, k=40) + ["vermin"] * insult + [draw.choice(groups)] * group))
        toxic.append(insult and group)
    toxic = np.array(toxic, np.int64)
    model = toxicity.train([toxicity.text_terms(t) for t in texts[:4000]], toxic[:4000])
    scores = np.array([model.score(model.features(t)) for t in texts[4000:]])
    assert (scores[toxic[4000:] == 1] >= 0.5).mean() > 0.75 and (scores[toxic[4000:] == 0] < 0.5).mean() > 0.98
    both, insult, group = (np.mean([model.score(model.features(t)) for t in x])
                           for x in ([f"vermin {g}" for g in groups], ["vermin"], groups))
    assert both > 0.5 > max(insult, group)


@pytest.mark.parametrize("cases", [["a", "b", "Ab", "don't", "'s", " ", " ", "  ", "\n", "\n\n", "\t", ".", ",", "...", "3", "é", "<|endoftext|>",
                                    "\0", "\x85", "\u3000", "\x0b", "-", "\r\n", "²", "_"]])
def test_encoder_equals_the_tokenizer_and_forgets(cases, monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_PIECES", 3000)
    encoder = tokens.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(7)
    for _ in range(5):
        texts = ["".join(draw.choices(cases, k=draw.randint(0, 20))) for _ in range(2000)] + [None]
        for text, ids in zip(texts, encoder.encode(texts)):
            assert ids.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, text
    assert len(encoder.known) < 20_000 and encoder.encode([]) == []


def test_audit_finds_each_damage(spark):
    records = spark.range(300).select(F.lit(3).alias("archive"), (F.col("id") * 5000).alias("offset"),
                                      fixity.warc_record(F.col("id").cast("string"), F.lit("body")).alias("record"))
    other = records.where("offset != 10000").withColumn("record", F.when(F.col("offset") == 1_000_000, F.lit(b"x")).otherwise(F.col("record")))
    found = {r.offset: r.second_sha256 is None for r in fixity.audit_replicas(records, other).collect()}
    assert found == {10000: True, 1_000_000: False}
    assert fixity.audit_replicas(records, records).count() == 0 == fixity.audit_replicas(records.limit(0), records.limit(0)).count()
    assert re.match(rb"WARC/1.0\r\n.*Content-Length: 4\r\n\r\nbody\r\n\r\n$", bytes(records.first().record), re.S)
