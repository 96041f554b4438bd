"""Importance resampling against a direct computation on made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from roadrisk.llm import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
FIELDS = "doc_id long, text string, weight string, rank int, h int"


def features(text: str | None) -> list[int]:
    words = WORD.findall((text or "").translate(LOWER))
    runs = [*words, *map(" ".join, zip(words, words[1:]))]
    return [zlib.crc32(run.encode()) % 10_000 for run in runs]


@given(texts=st.lists(st.none() | st.text("abB9 .É日-", max_size=40), max_size=6),
       most=st.sampled_from([0, 3, 100]))
def test_buckets(texts, most):
    words = resample.WordDictionary(most)
    raw = [None if t is None else t.encode() for t in texts]
    for _ in range(2):  # first all words are new, then the automaton knows some
        sizes, single, pairs = resample.feature_buckets(raw, words)
        assert sizes.tolist() == [len(WORD.findall((t or "").translate(LOWER))) for t in texts]
        expected = [features(t) for t in texts]
        assert single.tolist() == [b for f, n in zip(expected, sizes) for b in f[:n]]
        assert pairs.tolist() == [b for f, n in zip(expected, sizes) for b in f[n:]]


def test_long_words():
    text = f"a {'x' * 500} b {'é' * 31} {'y' * 62} {'z' * 63} a"
    for _ in range(2):
        sizes, single, pairs = resample.feature_buckets([text.encode()], resample.worker_dictionary())
        assert [*single, *pairs] == features(text) and sizes.tolist() == [7]


def test_resample(spark):
    rng = np.random.default_rng(2)
    vocabulary = ["road", "Rain", "tax", "x9", "olá", "crash", "news", "o'clock"]
    docs = [(i, " ".join(rng.choice(vocabulary[i % 3:], rng.integers(15, 60)))) for i in range(120)]
    docs += [(500, None), (501, ""), (502, "short text"), (503, "news " * 40_000)]
    target = ["road crash rain", None, "Crash! road"]
    s, t = (Counter(b for text in texts for b in features(text))
            for texts in ([d[1] for d in docs], target))
    total_s, total_t = sum(s.values()), sum(t.values())
    scored = []
    for doc_id, text in docs:
        found = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000)
                                            / ((s[b] + 1) * (total_t + 10_000)))) for b in found]
        weight = sum(gains) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, len(found), weight, score, (len(found) + 1) // 2 >= 20))
    ranked = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i for i, r in enumerate(ranked[:len(ranked) * 25 // 100], 1)}
    frame = spark.createDataFrame([(*d, "x", 1, 1) for d in docs], FIELDS).repartition(5)
    got = resample.resample(frame, spark.createDataFrame([(x,) for x in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == [(*r[:4], ranks.get(r[0])) for r in sorted(scored)]


def test_odd_rows(spark):
    texts = "text string"
    none = spark.createDataFrame([], f"doc_id long, {texts}")
    assert resample.resample(none, none).count() == 0
    same = spark.createDataFrame([(None, "w " * 30)] * 5 + [(3, "w " * 30)] * 4, f"doc_id long, {texts}")
    got = resample.resample(same, none).collect()
    assert len(got) == 9 and sorted(r.rank for r in got if r.rank) == [1, 2]
