"""Source comparison, embedding groups, phrases and replica audits against brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlens.llm import divergence, fixity, phrases, vector_groups

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Columns whose names clash with those that the operators use themselves.
DOCS = "doc_id long, text string, lang string, source string, term string, count long, rank int, phrase string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, "own", 1, 1, "own") for i, t, lang, s in rows], DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    draw = random.Random(5)
    words = ["Red", "red", "Äpfel", "oak", "elm", "a1b", "x", "fir,", "ash.", "yew"]
    rows = [(i, " ".join(draw.choices(words, k=30)), draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", None])) for i in range(150)]
    rows += [(200, None, "en", "a"), (201, "", "en", "empty"), (202, "12 34 !?", "xx", "a"), (203, " ".join(["oak elm fir"] * 40_000), "de", "b"), rows[3], rows[3]]
    return documents(spark, rows)


def expected_differences(rows, least, top):
    per_lang, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for r in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (r.text or "").translate(UPPER))
        per_lang[r.lang or ""].update(set(found))
        counts[r.lang or ""][r.source or ""].update(found)
    for lang, sources in counts.items():
        kept = [t for t, n in per_lang[lang].items() if n >= least]

        def price(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        whole = price(sum(sources.values(), Counter()))
        prices = {s: price(c) for s, c in sources.items()}
        for s, own in prices.items():
            pairs = [(sum(abs(own[t] - prices[o][t]) for t in kept), o) for o in prices if o != s]
            terms = [(own[t] - whole[t], t) for t in kept if sources[s][t] and own[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                yield from ((lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1))


@pytest.mark.parametrize("block_terms", [1 << 16, 2])
def test_source_differences_by_brute_force(spark, odd_docs, monkeypatch, block_terms):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block_terms)
    found = divergence.compare_sources(odd_docs, top=3, least_documents=20)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(expected_differences(odd_docs.collect(), 20, 3))
    assert divergence.compare_sources(odd_docs.limit(0)).count() == 0


def test_gallop_and_prices():
    draw = np.random.default_rng(2)
    for size in (0, 1, 700, 5000):
        keys, among = (np.unique(draw.integers(0, 20_000, n)) for n in (900, size))
        assert (divergence.gallop(keys, among) == np.searchsorted(among, keys)).all()
    assert divergence.prices(np.array([0, 10**15]), 3 * 10**15).tolist() == [1, 1 + 10**9 * (10**15 + 5) // (3 * 10**15)]


def expected_phrases(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for r in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (r.text or "").translate(UPPER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[r.lang or "und"] += len(words)
            for size in range(1, 6):
                counts[r.lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        frequent = {p: n for p, n in found.items() if n >= least}
        inner = {(p[i:j], n) for p, n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in frequent.items():
            if len(p) > 1 and (p, a) not in inner:
                score, cut = min((1000 * a * totals[lang] // (frequent[p[:k]] * frequent[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), frequent[p[:cut]], frequent[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize("chunk_words", [1_500_000, 500])
def test_phrases_by_brute_force(spark, odd_docs, monkeypatch, chunk_words):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk_words)
    monkeypatch.setattr(phrases, "PIECE_BYTES", 1000 if chunk_words == 500 else 1 << 22)
    found = phrases.collocations(odd_docs, least=12, top=40)
    assert sorted(map(tuple, found.collect())) == sorted(expected_phrases(odd_docs.collect(), 12, 40))
    assert phrases.collocations(odd_docs.limit(0)).count() == 0


def test_phrases_that_the_sample_missed(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(phrases, "SAMPLE_SHARE", 0.001)
    found = phrases.collocations(odd_docs, least=12, top=40)
    assert sorted(map(tuple, found.collect())) == sorted(expected_phrases(odd_docs.collect(), 12, 40))


def test_rare_phrases_of_frequent_words_are_not_sent(spark, monkeypatch):
    draw, count_phrases, sent = random.Random(8), phrases.count_phrases, []

    def watched(*args):
        counts = count_phrases(*args)
        sent.append(counts.count())
        return counts

    monkeypatch.setattr(phrases, "count_phrases", watched)
    words = [f"w{i}" for i in range(300)]
    docs = documents(spark, [(i, " ".join(draw.choices(words, k=100)) + " red oak", "en", "a") for i in range(400)])
    found = phrases.collocations(docs, least=40, top=40).collect()
    assert sorted(map(tuple, found)) == sorted(expected_phrases(docs.collect(), 40, 40)) and found[0].phrase == "red oak"
    # Nearly 40,000 pairs of these words occur, each about once in 2,000 places.
    assert sum(sent) < 1000


@pytest.mark.parametrize("top", [3, 60])
def test_chance_phrases_of_common_words_are_not_sent(spark, monkeypatch, top):
    draw, count_phrases, sent = random.Random(9), phrases.count_phrases, []

    def watched(*args):
        counts = count_phrases(*args)
        sent.append(counts.count())
        return counts

    monkeypatch.setattr(phrases, "count_phrases", watched)
    monkeypatch.setattr(phrases, "LARGE_LANGUAGE", 10_000)
    words = [f"w{i}" for i in range(20)]
    # "old fir" is always followed by the same common word, so it only counts as part of the longer phrase.
    ends = ["red oak tree", "red oak", "blue elm", "green ash w3 yew", "old fir w0"]
    rows = [(i, " ".join(draw.choices(words, k=100)) + " " + ends[i % 5], "en", "a") for i in range(500)]
    docs = documents(spark, rows + [(i + 500, "red oak w1", "de", "a") for i in range(50)])
    found = phrases.collocations(docs, least=40, top=top).collect()
    assert sorted(map(tuple, found)) == sorted(expected_phrases(docs.collect(), 40, top))
    # All 400 pairs of the common words are frequent. They are only needed where stronger phrases don't fill the ranks.
    assert (sum(sent) < 150) == (top == 3)


@pytest.mark.parametrize("block", [4096, 20])
def test_vector_groups_by_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_groups, "BLOCK", block)
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(300, 32))
    near = rows[0] + draw.normal(size=(80, 32)) * 0.1
    rows = np.concatenate([rows, near, rows[5:10] * 3, rows[7:8], rows[7:8]]).astype(np.float32).astype(float)
    data = [(i + 10, row.tolist(), 1) for i, row in enumerate(rows)]
    odd = [(1, None, 1), (2, [0.0] * 32, 1), (3, [None] * 32, 1), (4, [float("inf")] * 32, 1), (5, [float("nan")] * 32, 1), (6, [], 1)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_groups.similar_vectors(
        spark.createDataFrame([*data, *odd], "vec_id long, embedding array<float>, node int")).collect()}
    assert all(found[i] == (0, i) for i, *_ in odd)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    links = close.sum(axis=1) - 1
    names = np.arange(len(rows)) + 10
    for _ in rows:
        names = np.where(close, names, len(rows) + 10).min(axis=1)
    own = np.array([found[i + 10] for i in range(len(rows))])
    assert (own[:, 0] <= links).all() and own[:, 0].sum() >= 0.97 * links.sum()
    assert (own[:, 1] == names).mean() > 0.99
    assert vector_groups.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_audit_with_repeated_offsets_by_brute_force(spark):
    draw = random.Random(9)
    one = [(draw.randint(1, 2), draw.randint(0, 60) * 20_000, draw.choice("abcdef").encode()) for _ in range(200)]
    other = [r for r in one if draw.random() > 0.1] + [(1, 40_000, b"new"), (3, 0, b"a")]
    other = [(a, o, b"changed" if draw.random() < 0.05 else r) for a, o, r in other]
    kind = "archive int, offset long, record binary"
    found = fixity.audit_replicas(spark.createDataFrame([*one, (None, 1, b"x"), (1, 5, None)], kind), spark.createDataFrame(other, kind)).collect()
    sides = []
    for mine, others, column in ((one, other, "first_sha256"), (other, one, "second_sha256")):
        left = Counter((a, o, hashlib.sha256(r).hexdigest()) for a, o, r in mine) - Counter((a, o, hashlib.sha256(r).hexdigest()) for a, o, r in others)
        sides.append(left)
        assert Counter((r.archive, r.offset, r[column]) for r in found if r[column]) == left
    assert len(found) < sum(map(len, sides)) + 10 and all(r.first_sha256 != r.second_sha256 for r in found)
