"""Fingerprint groups, target-like sampling and the audit of filter orders against plain versions."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations
from zlib import crc32

import xxhash
from pyspark.sql import functions as F

from carelens.llm import filter_audit, importance_sampling, simhash

SCHEMA = "doc_id long, text string, lang string, score string, weight string, failed int, n long, id long, component_id int"


def _documents(spark, texts, langs=("en", None, "fr")):
    """Texts with ids from 1, and columns whose names the operators use themselves."""
    rows = [(i + 1, text, langs[i % len(langs)], "x", "y", 1, 2, 3, 4) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _texts(seed, count, words):
    """Made-up texts: random words, copies, near copies and odd ones."""
    draw = random.Random(seed)
    texts = [" ".join(f"w{draw.randrange(60)}" for _ in range(draw.randrange(1, words))) for _ in range(count)]
    texts += texts[:5] + [t + " end" for t in texts[5:25]] + [t.upper() for t in texts[:3]]
    return texts + [None, "", " \t\n", "one", "one two", "ÀÉ 日本 語   x", "A  b\x0bc\r\nd"]


def _fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def _groups(values, linked):
    """The smallest index that each index is linked with, directly or through others."""
    least = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            for j in range(i):
                if linked(values[i], values[j]) and least[i] != least[j]:
                    least[i] = least[j] = min(least[i], least[j])
                    changed = True
    return least


def test_fingerprints_and_groups_equal_a_search_over_all_pairs(spark):
    texts = _texts(1, 120, 60)
    rows = simhash.fingerprint_groups(_documents(spark, texts)).orderBy("doc_id").collect()
    values = [_fingerprint(t) for t in texts]
    assert [r["fingerprint"] for r in rows] == [f"{v:016x}" for v in values]
    assert [r["component_id"] for r in rows] == [k + 1 for k in _groups(values, lambda a, b: (a ^ b).bit_count() <= 2)]


def test_links_join_all_values_with_two_different_bits(spark):
    draw = random.Random(2)
    values = {0, 2**64 - 1, 1, 2**63, 2**63 + 1}
    for _ in range(6):  # crowds around a value, as many near copies have
        middle = draw.getrandbits(64)
        values |= {middle ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(12)) for _ in range(60)}
    values = sorted(values)
    signed = [(i, v - 2**64 if v >= 2**63 else v) for i, v in enumerate(values)]
    links = simhash._links(spark.createDataFrame(signed, "id long, fingerprint long")).collect()
    assert all((values[link["id"]] ^ values[link["to"]]).bit_count() <= 2 for link in links)
    edges = {frozenset(link) for link in links}
    assert (_groups(list(range(len(values))), lambda a, b: frozenset((a, b)) in edges)
            == _groups(values, lambda a, b: (a ^ b).bit_count() <= 2))


def test_fingerprints_of_repeated_and_missing_ids(spark):
    rows = [(3, "a b c d"), (3, "a b c d"), (3, "other words here"), (None, "a b c d"), (5, "a b c d"), (None, "alone with no id at all")]
    found = simhash.fingerprint_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 6
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == Counter({(3, 3): 3, (None, 3): 1, (5, 3): 1, (None, None): 1})
    assert simhash.fingerprint_groups(_documents(spark, [])).count() == 0


def test_long_texts_are_fingerprinted_and_counted_in_parts(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(1000))
    whole, buckets = simhash.fingerprint(text), Counter(b for part in importance_sampling.feature_buckets(text) for b in part.tolist())
    monkeypatch.setattr(simhash, "_HASHES_AT_ONCE", 7)
    monkeypatch.setattr(importance_sampling, "_WORDS_AT_ONCE", 7)
    assert simhash.fingerprint(text) == whole == _fingerprint(text)
    assert Counter(b for part in importance_sampling.feature_buckets(text) for b in part.tolist()) == buckets


def _features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def _sample(texts, target, percent, min_words):
    """(id, features, weight, score, rank) of each text, by counting and sorting everything."""
    found = [_features(t) for t in texts]
    s = Counter(b for _, buckets in found for b in buckets)
    t = Counter(b for text in target for b in _features(text)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    rows = []
    for i, (words, buckets) in enumerate(found, 1):
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words))
    fit = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k for k, r in enumerate(fit[:percent * len(fit) // 100], 1)}
    return [(*r[:4], ranks.get(r[0])) for r in rows]


def test_the_sample_equals_one_by_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(importance_sampling, "FEW", 5)
    texts, target = _texts(3, 300, 40), ["w1 w2 w3 w4", "W5 w6, w7", None, ""]
    documents = _documents(spark, texts).repartition(7)
    for percent, min_words in ((25, 20), (100, 0), (60, 1), (1, 30), (0, 0)):
        found = importance_sampling.importance_sample(documents, spark.createDataFrame([(t,) for t in target], "text string"), percent, min_words)
        assert sorted(map(tuple, found.collect())) == sorted(_sample(texts, target, percent, min_words), key=lambda r: r[0])


def test_sampling_repeated_and_missing_ids_and_empty_tables(spark):
    target = spark.createDataFrame([("a b",)], "text string")
    rows = [(1, "a b c")] * 7 + [(None, "a b c")] * 5 + [(2, None)]
    found = importance_sampling.importance_sample(spark.createDataFrame(rows, "doc_id long, text string"), target, 50, 1).collect()
    assert len(found) == 13
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5, 6]
    assert importance_sampling.importance_sample(_documents(spark, []), target).count() == 0
    assert importance_sampling.importance_sample(_documents(spark, ["a b"]), target.limit(0), 100, 1).first()["rank"] == 1


def test_selection_finds_every_place_among_ties(spark, monkeypatch):
    monkeypatch.setattr(importance_sampling, "FEW", 3)
    draw = random.Random(4)
    for values, kind in (([draw.randrange(-9, 9) for _ in range(200)], "long"), ([f"é{draw.randrange(50)}" for _ in range(99)], "string")):
        rows = spark.createDataFrame([(v,) for v in values], f"v {kind}").repartition(5)
        for n in (1, 2, len(values) // 3, len(values)):
            assert importance_sampling.nth_smallest(rows, "v", n) == sorted(values)[n - 1]


def _audit(rows, letters):
    """All orders applied one after the other to (part, failed letters, good) rows."""
    out, total = [], Counter()
    for part in {r[0] for r in rows}:
        for order in permutations(letters):
            left = [r for r in rows if r[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                failing = [r for r in rows if r[0] == part and letter in r[1]]
                total[part, letter] += len(gone)
                out.append((part, "".join(order), step, len(left), len(gone), len(failing) - len(gone),
                            sum(r[1] == letter for r in failing), sum(r[2] for r in gone)))
    return sorted((*r, total[r[0], r[1][r[2] - 1]]) for r in out)


def test_the_audit_equals_filtering_in_every_order(spark):
    texts = _texts(5, 60, 12)
    labels = [(i, i % 3 == 0) for i in range(1, 40)] + [(4, None), (6, False)]
    rules = {"A": lambda t: "w1" in t, "B": lambda t: len(t) < 12, "C": lambda t: "W" in t}
    columns = [F.coalesce("text", F.lit("")).contains("w1"), F.length(F.coalesce("text", F.lit(""))) < 12, F.coalesce("text", F.lit("")).contains("W")]
    documents = _documents(spark, texts)
    counts = filter_audit.count_failures(documents, columns, spark.createDataFrame(labels, "doc_id long, good boolean"))
    found = filter_audit.audit_orders(counts, "ABCD", ["good"])
    rows, seen = [], set()
    for i, text in enumerate(texts, 1):
        failed = "".join(letter for letter, rule in rules.items() if rule(text or "")) + ("D" if (text or "") in seen else "")
        seen.add(text or "")
        rows.append((("en", "", "fr")[(i - 1) % 3], failed, i < 40 and i % 3 == 0))
    assert sorted(map(tuple, found.collect())) == _audit(rows, "ABCD")


def test_the_audit_of_repeated_and_missing_ids(spark):
    rows = [(2, "same", "en"), (2, "same", "en"), (2, "same", "fr"), (None, "same", "en"), (7, "same", "en"), (None, "other", "en")]
    counts = filter_audit.count_failures(spark.createDataFrame(rows, "doc_id long, text string, lang string"), [],
                                         spark.createDataFrame([], "doc_id long, good boolean"))
    assert sorted((r["part"], r["failed"], r["n"]) for r in counts.where("n > 0").collect()) == [("en", 0, 3), ("en", 1, 2), ("fr", 0, 1)]
    assert filter_audit.audit_orders(counts.limit(0), "A", ["good"]).count() == 0


def test_every_order_passes_through_each_step_of_the_lattice_once():
    counts = filter_audit.path_counts(5)
    for step in range(5):
        assert sum(sum(row) for state, row in enumerate(counts) if state.bit_count() == step) == math.factorial(5)
