import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from carelens.llm import graphs, near_duplicates, private_data, source_mixing, url_filter, web_archive
from carelens.session import work_dir


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r.node: r.component for r in graphs.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 1 for k in range(2, 41)}, **{k: 100 for k in range(101, 160)}, 201: 200}
    assert graphs.components(spark.createDataFrame([], "a long, b long")).count() == 0


def spans_of(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in reversed(re.sub(r"\D", "", m[0]))]
        if 14 <= len(digits) <= 19 and sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub(r"\D", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_private_data_equals_a_plain_search(spark, odd_documents):
    # Made-up texts of pieces that addresses and numbers consist of.
    draw = random.Random(5)
    pieces = ["0", "00", "1", "25", "255", "256", ".", "-", " ", "@", "a", "b.c", "+", "(", ")", "é", "🎉", "4111111111111111", "\n"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 60))) for _ in range(1500)]
    texts += ["10.0.0.1 and 8.8.4.0, 0.0.0.0 and 010.000.00256.1", "a@b.com_x@y.org", "1.2.3.4.5.6.7.8", "9" * 4000, "a." * 4000, "1 " * 4000 + "z", "+1 2" * 2000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.base_spans] for r in private_data.find_private_data(df).collect()}
    assert got == {k: spans_of(t) for k, t in enumerate(texts)}
    assert private_data.find_private_data(odd_documents).where("size(spans) > 0").count() == 0
    assert private_data.find_private_data(odd_documents).count() == odd_documents.count()


def test_a_text_is_searched_once_for_digits(spark):
    found = spark.createDataFrame([(None,), ("",), ("no number + @",)], "text string").select(private_data.base_spans(F.col("text")).alias("spans"))
    assert found._jdf.queryExecution().analyzed().toString().count(", [0-9])") == 1
    assert [r.spans for r in found.collect()] == [[], [], []]


def test_identifiers_are_learnt_from_their_contexts(spark):
    # Made-up members: most give an address after "member contact", two a number of unknown form.
    known = [(k, f"In row {k % 3} the member contact user{k}@mail.example.com was noted.") for k in range(20)]
    unseen = [(50, "In a row the member contact QX-7731-B was noted."), (51, "Elsewhere QX-7731-B is named again, not 123456.")]
    df = spark.createDataFrame(known + unseen, "doc_id long, text string")
    rows = private_data.find_private_data(df, keep=["doc_id", "text"])
    masked = {r.doc_id: r.t for r in rows.select("doc_id", private_data.mask(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert masked[50] == "In a row the member contact <identifier> was noted."
    assert masked[51] == "Elsewhere <identifier> is named again, not 123456."
    assert masked[4] == "In row 1 the member contact <email> was noted."


def test_only_words_that_may_be_wanted_become_rows(spark):
    # Made-up text of 5,000 words, one of which comes after the context that is asked for.
    text = " ".join(f"letter{'abcdefgh'[k % 8]}" for k in range(5000)) + " member contact Gardener"
    texts = spark.createDataFrame([(1, 1, text)], "id long, text_key long, text string")
    asked = spark.createDataFrame([("member", "contact")], "a string, b string").select(F.xxhash64("a", "b").alias("context"))
    places = private_data._mentions(texts, lambda word, context, sieve: private_data._passes(sieve, context), private_data._sieve(asked))
    assert [(r.word, r.seed) for r in places.join(asked, "context").collect()] == [("Gardener", False)]
    assert places.count() == 1


def masked_texts(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = private_data.find_private_data(df, keep=["doc_id", "text"])
    masked = rows.select("doc_id", private_data.mask(F.col("text"), F.col("spans")).alias("t")).collect()
    return [r.t for r in sorted(masked)]


def test_addresses_and_identifiers_without_digits(spark):
    # Made-up members; "unlisted" stands in the place of an address but is an ordinary word.
    texts = [f"Today the member contact {name}@mail.example.com was noted." for name in "ann bob cleo dora emil finn gus hal ida jon".split()]
    texts += ["Today the member contact QX-ABCD was noted.", "Elsewhere QX-ABCD is named.", "Today the member contact unlisted was noted."]
    texts += ["An unlisted number.", "Some unlisted streets.", "They were unlisted then."]
    assert masked_texts(spark, texts)[10:] == [
        "Today the member contact <identifier> was noted.", "Elsewhere <identifier> is named.",
        "Today the member contact <identifier> was noted.", *texts[13:]]


def test_identifiers_are_learnt_from_records(spark):
    # Made-up records, in which each value follows another one.
    texts = [f"member AB-{99312 + k} phone: +1 (017) 555-77{k:02} mail: {'abcdefghijkl'[k]}@example.com end" for k in range(12)]
    texts += ["member AB-10000 phone: 555/0199/7 mail: someone(at)example end"]
    assert masked_texts(spark, texts)[12] == "member AB-10000 phone: <identifier> mail: <identifier> end"


def test_learning_goes_on_while_values_are_found(spark):
    # Made-up holders: values of each context are trusted only once those of the one before are.
    texts = []
    for k, word in enumerate(["red", "green", "blue", "black", "white", "grey"]):
        values = [f"user{k}{n}@example.com" for n in range(10 if k else 13)]
        values += [f"ID-{step}-{n}00" for step in (k - 1, k) if step >= 0 for n in range(3)]
        texts += [f"Note {word} holder {v} here." for v in values]
    assert masked_texts(spark, texts)[-6:] == ["Note grey holder <identifier> here."] * 6


def plain_groups(rows, size, percent):
    """Smallest reachable id by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            shared = len(sets[a] & sets[b])
            if a < b and group[a] != group[b] and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    # Made-up copies: each group changes a different share of the words of one text.
    draw = random.Random(3)
    rows, word = [], lambda: "".join(draw.choices("abcdefgh", k=5))
    shared = " ".join(word() for _ in range(40))
    for group in range(6):
        base = [word() for _ in range(150)]
        for k in range(30):
            copy = [word() if draw.random() < draw.choice([0, 0.01, 0.02, 0.03]) else w for w in base]
            rows.append((len(rows), " ".join(copy[:draw.choice([150, 150, 140])]) + (" " + shared if group % 2 else "")))
    rows += [(len(rows) + k, f"{shared} {' '.join(word() for _ in range(60))}") for k in range(40)]
    rows += [(900, None), (901, ""), (902, "two words"), (903, "TWO  words"), (904, "one")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for size, percent, block_rows in ((3, 85, 4), (5, 80, 100)):
        monkeypatch.setattr(near_duplicates, "_BLOCK_ROWS", block_rows)
        got = near_duplicates.near_duplicate_groups(df, size=size, percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(rows, size, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_sketches_hold_the_first_values_in_order(spark):
    df = spark.createDataFrame([(k, " ".join(f"w{k}x{n}" for n in range(80))) for k in range(5)], "doc_id long, text string")
    sketches, sets = ({r.id: r.shingles for r in near_duplicates._sets(df, "doc_id", "text", 3, only).collect()} for only in (True, False))
    assert sketches == {k: sorted(s)[:near_duplicates.SKETCH_VALUES] for k, s in sets.items()}


def test_near_duplicates_of_odd_documents(odd_documents):
    got = near_duplicates.near_duplicate_groups(odd_documents).collect()
    assert len(got) == odd_documents.count()
    assert {r.doc_id: r.component_id for r in got if r.doc_id} == {**{k: k for k in range(1, 10)}, 7: 1}
    assert near_duplicates.near_duplicate_groups(odd_documents.where("false")).count() == 0


def plain_targets(sizes):
    """Sources take weights in turn; who exceeds three times its size stops there."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: k % 3 + 1 for k, s in enumerate(names)}
    full, rest = {}, sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        level = rest / sum(weight[s] for s in open_) if open_ else 0
        over = [s for s in open_ if level * weight[s] > 3 * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in open_}
        for s in over:
            full[s] = 3.0 * sizes[s]
            rest -= full[s]


def test_mix_meets_its_targets(spark):
    draw = random.Random(9)
    counts = {"a": 500, "b": 3, "c": 40, "d": 1, None: 20, "e": 100}
    rows = [(s, draw.randint(0, 400)) for s, n in counts.items() for _ in range(n)]
    df = spark.createDataFrame([(k, s, n) for k, (s, n) in enumerate(rows)], "doc_id long, source string, size long")
    sizes = {s: sum(n for t, n in rows if t == s) for s in counts}
    mix = source_mixing.mix_sources(df).collect()
    assert len(mix) == len(rows) and all(0 <= r.taken <= 3 * r["size"] for r in mix)
    for s, target in plain_targets(sizes).items():
        own = [r for r in mix if r.source == s]
        assert own[0].target == pytest.approx(target) and own[0].source_size == sizes[s]
        assert abs(sum(r.taken for r in own) - target) <= 1
    again = source_mixing.mix_sources(df.repartition(7, "size")).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in mix}


def test_mix_of_odd_documents(odd_documents):
    mix = source_mixing.mix_sources(odd_documents, keep=["doc_id", "text", "size"][:2])
    assert mix.count() == odd_documents.count() and mix.columns[:2] == ["doc_id", "text"]
    assert source_mixing.mix_sources(odd_documents.where("false")).count() == 0
    assert {r.taken for r in source_mixing.mix_sources(odd_documents.withColumn("size", F.lit(None))).collect()} == {0}


RULES = [("com", "/", "allow"), ("bad.com", "/en/", "block"), ("www.bad.com", "/en/", "allow"), ("net", "/es/", "block")]


def test_url_rules_and_their_aliases(spark):
    link = lambda to: f'<html><head><link href="{to}" rel="canonical"></head></html>'
    pages = [(1, "http://X.bad.com/en/1", None), (2, "http://www.BAD.com/en/1?a#b", ""), (3, "http://bad.com", ""),
             (4, None, "x"), (5, "no url", "x"), (6, "http://a.org/page", link("http://m.net/es/1")),
             (7, "http://b.org/old", '<meta http-equiv="refresh" content="0; url=http://a.org/page">'),
             (8, "http://c.org/x?utm_source=y#top", link("/x")), (9, "http://d.org/", link("//e.com/")), (9, "http://d.org/", link("//m.net/es/2"))]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = [tuple(r) for r in url_filter.filter_pages(df, rules, url_filter.page_links(df)).orderBy("page_id").collect()]
    assert got == [
        (1, "x.bad.com", "/en/1", "bad.com/en/", "block"), (2, "www.bad.com", "/en/1", "www.bad.com/en/", "allow"),
        (3, "bad.com", "", None, "allow"), (4, "", "", None, "allow"), (5, "", "", None, "allow"),
        (6, "a.org", "/page", None, "block"), (7, "b.org", "/old", None, "block"), (8, "c.org", "/x", None, "allow"),
        (9, "d.org", "/", None, "allow"), (9, "d.org", "/", None, "allow")]


def test_every_link_of_a_page_counts(spark):
    html = ('<link rel="canonical" href="../x/./page.html?a=1&amp;b=2#top"><link rel=canonical href=other>'
            '<meta http-equiv="refresh" content="0; url=?p=2">')
    pages = [("http://a.org/d/e/1?ref=z", html), ("http://b.org", '<link rel="canonical" href="page.html?ref=y">'),
             ("http://c.org/d/e", '<link rel="canonical" href="../../..">'), ("no url", '<link rel="canonical" href="page.html">')]
    df = spark.createDataFrame(pages, "url string, html string")
    assert sorted(tuple(r) for r in url_filter.page_links(df).collect()) == [
        ("http://a.org/d/e/1?ref=z", "http://a.org/d/e/1"), ("http://a.org/d/e/1?ref=z", "http://a.org/d/e/1?p=2"),
        ("http://a.org/d/e/1?ref=z", "http://a.org/d/e/other"), ("http://a.org/d/e/1?ref=z", "http://a.org/d/x/page.html?a=1&b=2"),
        ("http://b.org", "http://b.org/page.html?ref=y"), ("http://b.org/page.html?ref=y", "http://b.org/page.html"),
        ("http://c.org/d/e", "http://c.org/")]


def test_archives_give_back_every_page(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 7)
    body = "<p>Größe</p>" * 20
    pages = [(k, f"http://www.example.com/{k % 30}", f"{body}{k % 50}") for k in range(200)]
    pages += [(k, "http://hot.example.com/", "short") for k in range(200, 260)]
    pages += [(300, None, None), (301, "no url\nat all", "\r\n\r\n"), (7, pages[7][1], pages[7][2])]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    folder = work_dir(spark, "archive-test")
    captures = web_archive.write_archives(df, folder)
    index = web_archive.build_index(captures, folder, parts=3)
    key = web_archive.url_key(F.col("url")).alias("key")
    got = web_archive.read_records(web_archive.look_up(df.select(key), index, folder), folder).collect()
    text = {k: (html or "").encode() for k, _, html in pages}
    assert sorted(r.page_id for r in got) == sorted(k for k, _, _ in pages)
    for r in got:
        first = r.page_id % 50 if r.page_id < 200 else r.page_id
        assert r.payload_bytes == len(text[r.page_id])
        assert (r.record_type, r.refers_to) == (("response", None) if first == r.page_id else ("revisit", first))
        assert bytes(r.payload) == (text[r.page_id] if r.record_type == "response" else b"")
    one = spark.createDataFrame([("http://www.example.com/3",), ("http://none.example.com/",)], "url string").select(key)
    assert {r.page_id % 30 for r in web_archive.look_up(one, index, folder).collect()} == {3}
    empty = web_archive.write_archives(df.where("false"), folder)
    assert web_archive.look_up(one, web_archive.build_index(empty, folder), folder).count() == 0


def test_wrong_payloads_are_noticed():
    digest = hashlib.sha256(b"right").hexdigest()
    date = "1970-01-01T00:00:00Z"
    good = web_archive.parse_record(web_archive._record(1, "http://a.org/", b"right", digest, None, date))
    assert (good["payload_bytes"], good["payload_digest"]) == (5, digest)
    with pytest.raises(ValueError, match="damaged"):  # deliberately another payload of the same length
        web_archive.parse_record(web_archive._record(1, "http://a.org/", b"wrong", digest, None, date))
