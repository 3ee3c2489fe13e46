import collections
import hashlib
import os
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelens.llm import decontamination, language_id, line_quality, quality_classifier, queries, token_counts

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts_of(df):
    return {r.doc_id: r.text or "" for r in df.select("doc_id", "text").collect()}


def test_token_counts_equal_the_tokenizer(spark, vocabulary, odd_documents, sf001):
    signs = [(1000 + k, f"a{chr(c)}b {chr(c)}{chr(c)}  it's <|endoftext|>") for k, c in enumerate(range(1, 0x2100, 7))]
    documents = (spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
                 .union(spark.createDataFrame(signs, "doc_id long, text string")))
    tokenizer = Tokenizer.from_file(vocabulary)
    for df in (documents, odd_documents):
        texts = texts_of(df)
        want = {i: (len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False).ids)) for i, t in texts.items()}
        got = token_counts.count_tokens(df, vocabulary).collect()
        assert len(got) == df.count() and {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want


def test_token_counts_reject_other_vocabularies(vocabulary):
    with pytest.raises(ValueError, match="no byte-level BPE"):
        token_counts.Vocabulary(vocabulary.replace("byte_bpe_50k", "word_bpe_49k"))


def text_figures(text):
    words = re.findall(WORD, text)
    grams = collections.Counter(zip(words, words[1:], words[2:]))
    repeated = {k + d for k in range(len(words) - 2) if grams[tuple(words[k:k + 3])] > 1 for d in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_line_figures_equal_a_plain_count(spark, odd_documents, sf001):
    for df in (spark.read.parquet(f"{sf001}/documents.parquet"), odd_documents):
        got = {r.doc_id: tuple(r[2:7]) for r in line_quality.clean_lines(df).collect()}
        assert got == {i: text_figures(t) for i, t in texts_of(df).items()}


def test_bad_lines_are_cut_and_heavy_losses_rejected(spark):
    prose = "\n".join(f"Sentence number {k} has words of its own, such as w{k}a, w{k}b and w{k}c." for k in range(8))
    menu = "\n".join(f"Home{k} | News{k} | Sport{k} | Weather{k} | Contact{k} | About{k}" for k in range(20))
    df = spark.createDataFrame([(1, prose + "\nAll rights reserved by the owner of this page.\nRead more"), (2, prose + "\n" + menu)],
                               "doc_id long, text string")
    one, two = line_quality.clean_lines(df).orderBy("doc_id").collect()
    assert one.clean_text == prose + "\n" and one.kept and one.n_failed_lines == 2
    assert two.clean_text == prose + "\n" and not two.kept and not two.base_failed


def passages(items, text, size=10):
    words = lambda s: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), s or ""))
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        told = words(passage)
        for window in {tuple(told[k:k + size]) for k in range(max(1, len(told) - size + 1))} if told else ():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found.add(item)
    return len(own), len(hit), sorted(found - {None})


@pytest.mark.parametrize("block", [8_000_000, 300])
def test_contamination_equals_a_plain_search(spark, odd_documents, sf001, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)  # one block, and several in turn
    documents = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id % 4 = 0 or doc_id < 20").select("doc_id", "text")
    items = [(i, t) for i, t in spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").limit(12).collect()]
    items += [(None, "item without an id"), (901, "the"), (902, " .. "), (903, "A few WORDS"), (904, None), (905, "twice the same row"), (901, "plain")]
    quoted = [(5000 + k, f"Before it {t}\nafter it") for k, (_, t) in enumerate(items) if t]
    documents = documents.union(spark.createDataFrame(quoted, "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for df in (documents, odd_documents.where("length(text) < 1000 or text is null")):
        got = decontamination.find_contamination(df, benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == {
            i: passages(items, t) for i, t in texts_of(df).items()}


def test_contamination_without_items(odd_documents, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_contamination(odd_documents, none).where("n_hit > 0").count() == 0


def test_languages_of_held_out_documents(spark, sf01):
    got = queries.document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = got.collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held = [r.lang == r.lang_pred for r in rows if r.held_out]
    assert sum(held) > 0.97 * len(held)


def test_languages_of_odd_documents(odd_documents):
    model = language_id.train(odd_documents)
    assert model.languages == ["de", "en", "la"]
    told = {r.doc_id: r for r in language_id.identify_languages(odd_documents, model).collect()}
    assert [told[i].language for i in (2, 3, 4)] == ["und"] * 3 and told[2].score == 0
    assert told[5].language == "la" and told[8].language == "de"
    none = language_id.train(odd_documents.where("lang is null"))
    assert {r.language for r in language_id.identify_languages(odd_documents, none).collect()} == {"und"}


def test_grades_tell_toxic_and_poor_documents_apart(spark, data_dir):
    tables = f"{data_dir}/sf0.1"  # the smaller tables have too few toxic documents to learn from
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    grade = F.expr("case when toxic = 1 then 0 when quality = 0 then 1 else 2 end")
    rated = documents.join(spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", grade.alias("grade")), "doc_id")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality_classifier.train(rated.where(~held_out), 3)
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all()
    told = quality_classifier.grade_documents(rated.where(held_out), model, keep=["grade"]).collect()
    assert all(r.at_least[0] >= r.at_least[1] for r in told)
    right = [(r.at_least[1] >= 0.5) == (r.grade == 2) for r in told]
    assert sum(right) > 0.93 * len(right)
    toxic = [r.at_least[1] < 0.5 for r in told if r.grade == 0]
    assert sum(toxic) > 0.93 * len(toxic)


def test_grades_of_odd_documents(odd_documents):
    model = quality_classifier.train(odd_documents.withColumn("grade", F.col("doc_id") % 2), 2)
    assert quality_classifier.grade_documents(odd_documents, model).count() == odd_documents.count()
    empty = quality_classifier.train(odd_documents.withColumn("grade", F.lit(None)), 3)
    assert quality_classifier.grade_documents(odd_documents, empty).select("at_least").distinct().count() == 1


def test_operators_take_empty_tables(odd_documents, vocabulary):
    none = odd_documents.where("false")
    model = language_id.train(none)
    for df in (token_counts.count_tokens(none, vocabulary), line_quality.clean_lines(none),
               decontamination.find_contamination(none, none.withColumn("item_id", F.lit(1))),
               language_id.identify_languages(none, model)):
        assert df.count() == 0


def test_contamination_digest(spark, sf001):
    rows = queries.document_contamination(spark, sf001).collect()
    assert all((r.items_sha256 == hashlib.sha256(b"").hexdigest()) == (not r.contaminated) for r in rows)


def test_grades_take_lengths_from_a_column(spark):
    rated = spark.createDataFrame([(k, "good words" if k % 2 else "bad signs", k % 2) for k in range(40)], "doc_id long, text string, grade int")
    plain = quality_classifier.train(rated, 2)
    told = quality_classifier.train(rated.withColumn("chars", F.length("text")), 2, length_column="chars")
    assert plain.weights.any() and (plain.weights == told.weights).all()
    # Texts said to be very long leave no room for any in the sample.
    assert not quality_classifier.train(rated.withColumn("chars", F.lit(10**15)), 2, length_column="chars").weights.any()


def test_language_slices_are_bounded_in_bytes():
    column = pa.array(["some words " * 1000] * 100)
    slices = [texts for _, texts in language_id._text_batches([pa.RecordBatch.from_arrays([column], ["text"])], 0)]
    assert sum(map(len, slices)) == 100 and max(len(texts.data) for texts in slices) <= 1 << 18
