"""Document operators on small tables made up for the test, against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadrisk.llm import fingerprint, lines, mixing, neardup, outliers, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
WORDS = [f"w{i}" for i in range(400)]


def table(spark, texts, ids=None, sources=None):
    rows = [(i if ids is None else ids[i], t, "en", sources[i] if sources else "s", 0, "clash")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text, width):
    w = (text or "").lower().split()
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def components(texts, width, percent):
    sets, group = [shingles(t, width) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = sets[a] & sets[b]
            if both and 100 * len(both) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    base = rng.choices(WORDS, k=200)
    texts = [None, "", " \n", "two words", "Two  WORDS", "one"]
    for i in range(60):  # copies with up to 12 changed words, so that many pairs are borderline
        copy = list(base)
        for at in rng.sample(range(200), i % 13):
            copy[at] = f"new{rng.random()}"
        texts.append(" ".join(copy))
    texts += [texts[20]] * 5 + [" ".join(rng.choices(WORDS, k=50)) for _ in range(20)]
    got = {r.doc_id: r for r in neardup.near_duplicates(table(spark, texts), 3, 85).collect()}
    assert [got[i].component_id for i in range(len(texts))] == components(texts, 3, 85)
    assert [got[i].n_shingles for i in range(len(texts))] == [len(shingles(t, 3)) for t in texts]


@pytest.mark.parametrize("few", [0, neardup.FEW])
def test_large_group_around_the_threshold_equals_brute_force(spark, monkeypatch, few):
    monkeypatch.setattr(neardup, "FEW", few)
    rng = random.Random(8)

    def changed(words, n):
        """``words`` with ``n`` of them replaced or left out."""
        copy = list(words)
        for at in rng.sample(range(len(words)), n):
            copy[at] = rng.choice(["", f"new{rng.randrange(60)}", f"new{rng.random()}"])
        return " ".join(copy).split()
    base = rng.choices(WORDS, k=200)
    copies = [base] + [changed(base, rng.randrange(4, 10)) for _ in range(400)]
    # Copies of copies: linked to each other, most of them not to the first text.
    copies += [changed(copies[rng.randrange(1, 12)], rng.randrange(1, 6)) for _ in range(150)]
    rng.shuffle(copies)
    texts = [" ".join(words) for words in copies]
    got = {r.doc_id: r.component_id
           for r in neardup.near_duplicates(table(spark, texts), 3, 85).collect()}
    expected = components(texts, 3, 85)
    assert len(set(expected)) > 50
    assert [got[i] for i in range(len(texts))] == expected


def test_sketch_keeps_an_unlucky_pair_at_the_threshold(spark):
    # 8,500 of 10,000 shingles shared, but more bins differ than in 99.8 percent of such pairs.
    hashes = np.random.default_rng(1325).integers(0, 2**63, 10_000, dtype=np.uint64)
    a, b = (neardup.sketch(s).view(np.int64).tolist() for s in (hashes[:9_250], hashes[750:]))
    df = spark.createDataFrame([(a, b)], "a array<long>, b array<long>")
    assert df.select(neardup.may_reach("a", "b", 85)).first()[0]


def test_distinct_documents_with_odd_ids(spark):
    long = " ".join(WORDS[:50])
    docs = table(spark, [long, long, "other text here", "other text here", None, "x y"],
                 ids=[5, None, 2, 2, 2, 2])
    got = neardup.distinct_documents(docs)
    assert got.columns == docs.columns
    assert sorted(r.text or "" for r in got.collect()) == sorted(["", long, "other text here", "x y"])
    assert neardup.distinct_documents(docs.limit(0)).count() == 0


def test_repeated_passages_go_but_for_the_first(spark):
    passage = "\n".join(f"line {i} of a passage that several documents hold in common" for i in range(6))
    texts = [f"first\n{passage}\nown end", f"second start\nmore\n{passage}", "short\nline", None, "",
             passage, "short\nline"]
    got = {r.doc_id: r for r in lines.without_repeated_chunks(table(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[0].removed_lines == 0
    assert got[1].text.startswith("second start\nmore") and got[1].removed_lines >= 4
    assert got[5].removed_lines >= 4
    assert [got[i].text for i in (2, 3, 4, 6)] == ["short\nline", None, "", "short\nline"]


def test_long_passages_of_short_lines_go(spark):
    passage = "\n".join(f"item {i} of the list" for i in range(12))
    texts = [f"one\n{passage}\ntwo", f"three\n{passage}\nfour", "item 1 of the list\nitem 2 of the list"]
    got = {r.doc_id: r for r in lines.without_repeated_chunks(table(spark, texts)).collect()}
    assert [got[i].text for i in range(3)] == [texts[0], "three\nfour", texts[2]]


def test_passages_of_two_lines_go(spark):
    shared = [f"passage {i} {'begins ' * 9}\nand {i} {'ends ' * 9}" for i in range(40)]
    texts = ["\n".join(f"{p}\nown {d} {i}" for i, p in enumerate(shared)) for d in range(2)]
    got = {r.doc_id: r for r in lines.without_repeated_chunks(table(spark, texts)).collect()}
    assert got[0].text == texts[0]
    assert got[1].text == "\n".join(f"own 1 {i}" for i in range(40)) and got[1].removed_lines == 80


def test_passages_repeated_in_one_document_go(spark):
    passage = "\n".join(f"line {i} of a passage that stands here again and again" for i in range(3))
    texts = [f"{passage}\nonce\n{passage}\ntwice\n{passage}", "\n".join(["over and over " * 5] * 9)]
    got = {r.doc_id: r for r in lines.without_repeated_chunks(table(spark, texts)).collect()}
    assert got[0].text == f"{passage}\nonce\ntwice" and got[0].removed_lines == 6
    assert got[1].text == "\n".join(["over and over " * 5] * 2)


def without_repeats(texts, least=lines.LEAST_CHARS):
    """The texts without runs of line pairs that stood before, one pair at a time."""
    first, out = {}, []
    for d, text in enumerate(texts):
        ls, gone, run = (text or "").split("\n"), set(), []
        for i in range(len(ls)):
            origin = first.setdefault(tuple(ls[i:i + 2]), (d, i)) if i + 1 < len(ls) else (d, i)
            if origin[0] != d or i > origin[1] + 1:
                run.append(i)
            elif run:
                if len("\n".join(ls[run[0]:run[-1] + 2])) >= least:
                    gone |= set(range(run[0], run[-1] + 2))
                run = []
        out.append(text and "\n".join(x for i, x in enumerate(ls) if i not in gone))
    return out


def test_repeated_passages_equal_brute_force(spark, monkeypatch):
    rng = random.Random(12)
    passages = [[f"{rng.choice(WORDS)} {rng.choice(WORDS)} passage {p}" for _ in range(rng.choice([2, 5, 40]))]
                for p in range(12)]

    def text():
        parts = [rng.choice(passages) if rng.random() < 0.5 else [f"own {rng.random()}"] for _ in range(9)]
        ls = sum((part[rng.choice([0, 0, 1]):] for part in parts), [])
        return "\n".join(x for x in ls if rng.random() < 0.97)
    texts = [text() for _ in range(60)] + [None, "", "\n\n\n", "a\n" * 90]
    for common in (lines.COMMON, 3):  # the second joins most repeats by broadcast
        monkeypatch.setattr(lines, "COMMON", common)
        got = {r.doc_id: r.text for r in lines.without_repeated_chunks(table(spark, texts)).collect()}
        assert [got[i] for i in range(len(texts))] == without_repeats(texts)


def test_texts_are_sent_once(spark):
    passage = "\n".join(" ".join(WORDS[20 * i:20 * i + 20]) for i in range(6))
    docs = table(spark, [f"{passage}\nown text {i} {WORDS[i]}" for i in range(4)])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for kept in (lines.without_repeated_chunks(docs), lines.without_repeated_chunks(docs, removed=None),
                     lines.without_repeated_chunks(docs.select("doc_id", "text"))):
            assert sorted(r.text.count("\n") for r in kept.collect()) == [0, 0, 0, 6]
            assert "ReusedExchange [doc" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_chunks_resist_shifts(spark):
    passage = [f"line {i} of a long passage" for i in range(200)]
    df = spark.createDataFrame([("\n".join(passage),), ("\n".join(["new start"] + passage),)], "t string")
    a, b = [[c["hash"] for c in r[0]] for r in df.select(lines.line_chunks(F.split("t", "\n"))).collect()]
    assert len(a) > 10 and a[1:] == b[-len(a) + 1:]


def test_columns_with_clashing_names_stay(spark):
    passage = "\n".join(" ".join(WORDS[20 * i:20 * i + 20]) for i in range(6))
    names = ["cuts", "target", "p", "copies", "key", "hash", "doc", "expected", "cut_key", "_size",
             "origin", "rank", "grp", "distance", "component_id", "class", "text_2"]
    docs = table(spark, [f"{passage}\nown text {i} {WORDS[i]}" for i in range(4)]).select(
        "*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    for kept in (lines.without_repeated_chunks(docs, removed=None), mixing.mix_documents(docs),
                 neardup.distinct_documents(docs), outliers.accepted_documents(docs)):
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_empty_tables(spark):
    none = table(spark, ["x"]).limit(0)
    for result in (lines.without_repeated_chunks(none), mixing.mix_documents(none), mixing.mix_sizes(none),
                   outliers.judge_documents(none), fingerprint.fingerprint_edits(none)):
        assert result.count() == 0


def test_fingerprints_add_up(spark):
    df = spark.createDataFrame([("a b.\nc d.\ne", "e\na b.\nc d.", "a b.", "c d.\ne", None)],
                               "x string, y string, part string, rest string, none string")
    v = {c: fingerprint.fingerprint(F.col(c)) for c in df.columns}
    r = df.select(
        (v["x"] == v["y"]).alias("order"), (v["x"] == v["rest"]).alias("different"),
        (fingerprint.combined(v["part"], v["rest"]) == v["x"]).alias("insert"),
        (fingerprint.combined(v["x"], v["part"], -1) == v["rest"]).alias("delete"),
        fingerprint.likeness(v["none"], v["none"]).alias("empty")).first()
    assert r.asDict() == {"order": True, "different": False, "insert": True, "delete": True,
                          "empty": 1.0}


def test_edited_documents(spark):
    texts = [". ".join(f"sentence {d} {i}" for i in range(40)) for d in range(30)] + [None, texts_tie()]
    got = {r.doc_id: r for r in fingerprint.fingerprint_edits(table(spark, texts)).collect()}
    assert len(got) == len(texts) and got[30].n_chars == 0
    assert all(0.2 < got[i].near_edited < 0.8 and got[i].near_next < 0.35 for i in range(1, 30))
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_likeness_of_long_documents(spark):
    def text(*parts):
        return "\n".join(f"sentence {name} {i}" for name, n in parts for i in range(n))
    df = spark.createDataFrame([(text(("a", 20_000)), text(("a", 10_000), ("b", 10_000)),
                                 text(("c", 20_000)))], "a string, half string, other string")
    v = {c: fingerprint.fingerprint(F.col(c)) for c in df.columns}
    half, other = df.select(*[v[c].alias(c) for c in df.columns]).select(
        fingerprint.likeness(F.col("a"), F.col("half")),
        fingerprint.likeness(F.col("a"), F.col("other"))).first()
    assert 0.2 < half < 0.8 and other < 0.35


def texts_tie():
    return "été " * 10


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=rng.choice([3, 30, 90]))) for _ in range(900)] + [None, ""]
    sources = [rng.choice("aaaaabc") if i % 50 else None for i in range(len(texts))]
    docs = table(spark, texts, sources=sources)
    rows = mixing.mix_sizes(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_sizes(docs.repartition(5)).collect())
    total = sum(r["size"] for r in rows)
    by_source = {}
    for r in rows:
        assert r.taken in (0, r["size"], 2 * r["size"])
        s = by_source.setdefault(sources[r.doc_id], [r.target, r.source_size, 0])
        s[2] += r.taken
    assert sum(s[0] for s in by_source.values()) == pytest.approx(1.5 * total)
    assert all(abs(s[2] - s[0]) <= 90 and s[0] <= 2 * s[1] for s in by_source.values())
    assert mixing.mix_documents(docs).columns == docs.columns


def test_outliers(spark):
    rng = random.Random(7)
    clean = [" ".join(rng.choices(WORDS, k=60)) for _ in range(150)]
    # Junk made up for the test: symbols after every word, and one word over and over.
    junk = [" ".join(w + "###" for w in rng.choices(WORDS, k=60)) for _ in range(20)]
    texts = clean + junk + ["again " * 50, None, "", "few words"]
    got = {r.doc_id: r for r in outliers.judge_documents(table(spark, texts)).collect()}
    assert all(got[i].kept for i in range(150))
    assert not any(got[i].kept for i in range(150, len(texts)))
    assert [got[i].base_failed for i in (150, 170, 171, 172, 173)] == [False, True, True, True, True]
    assert outliers.accepted_documents(table(spark, texts)).count() == 150


@pytest.mark.parametrize("few_groups", [True, False])
def test_small_groups_lean_on_their_language(spark, monkeypatch, few_groups):
    if not few_groups:  # join by repeated group rows instead of a broadcast
        monkeypatch.setattr(outliers, "BROADCAST_GROUPS", 0)
    rng = random.Random(17)
    texts = [" ".join(rng.choices(WORDS, k=60)) for _ in range(130)]
    sources = ["large"] * 100 + [f"small {i % 10}" for i in range(30)]
    # Junk made up for the test, alone in its source.
    texts.append(" ".join(w + "###" for w in rng.choices(WORDS, k=60)))
    got = {r.doc_id: r.kept for r in outliers.judge_documents(
        table(spark, texts, sources=sources + ["alone"])).collect()}
    assert all(got[i] for i in range(130)) and not got[130]


@pytest.mark.parametrize("text", ["a b c d e f", "a b c d e a b c d e", "a a a a a a", "a b c d",
                                  "x a b c d e y a b c d e z"])
def test_repeated_words(text):
    words = text.encode().split()
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    assert outliers.repeated_words(words) == len(covered)


def test_quality_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = quality.score_documents(docs, labels).join(labels, "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.95
    odd = quality.score_documents(table(spark, [None, ""]), labels.limit(0)).collect()
    assert [r.score for r in odd] == [0.5, 0.5]
