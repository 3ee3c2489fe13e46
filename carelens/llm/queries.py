"""The operators applied to whole tables: ``(spark, tables_dir) -> DataFrame``.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import (decontamination, filter_audit, importance_sampling, language_id, line_quality, near_duplicates, private_data,
                          quality_classifier, simhash, source_mixing, token_counts, url_filter, web_archive)
from carelens.session import work_dir
from carelens.sources.tables import read_table

MAX_TOKENS = 512

#: Host, path and verdict.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]

#: Of rated documents: toxic ones, poor ones and good ones.
GRADES = 3


def word_count(text: Column) -> Column:
    """Runs of anything but white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (token_counts.count_tokens(read_table(spark, tables_dir, "documents"), vocabulary)
            .withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS))


def document_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept after its bad lines are cut."""
    return line_quality.clean_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_failed_lines", "n_lost_words")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or through its aliases."""
    pages = read_table(spark, tables_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_pages(pages, rules, url_filter.page_links(pages))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document inside benchmark passages, and the items they come from."""
    found = decontamination.find_contamination(read_table(spark, tables_dir, "documents"),
                                               read_table(spark, tables_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out quarter of them."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = language_id.train(documents.where(~held_out))
    return (language_id.identify_languages(documents, model)
            .select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score"))


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is more likely good than not."""
    documents = read_table(spark, tables_dir, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rated = documents.select("doc_id", "text", F.length("text").alias("chars")).join(
        read_table(spark, tables_dir, "labels").select("doc_id", grade.alias("grade")), "doc_id")
    model = quality_classifier.train(rated, GRADES, length_column="chars")
    return (quality_classifier.grade_documents(documents, model)
            .select("doc_id", "expected_grade", F.col("at_least")[0].alias("p_not_toxic"),
                    F.col("at_least")[1].alias("p_good"), (F.col("at_least")[1] >= 0.5).alias("kept")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    documents = read_table(spark, tables_dir, "documents")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return source_mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "source")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it comes back from web archives that were written and indexed just before."""
    pages, folder = read_table(spark, tables_dir, "pages"), work_dir(spark, "web-archive")
    index = web_archive.build_index(web_archive.write_archives(pages, folder), folder)
    places = web_archive.look_up(pages.select(web_archive.url_key(F.col("url")).alias("key")), index, folder)
    return (web_archive.read_records(places, folder)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind, and where."""
    found = private_data.find_private_data(read_table(spark, tables_dir, "documents"))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(private_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(private_data.span_text(F.col("base_spans")), 256).alias("base_sha256"),
                        private_data.span_text(F.col("spans")).alias("spans"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and which one of a group is kept."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), size=3, percent=85)


def target_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by likeness to the benchmark's texts."""
    return importance_sampling.importance_sample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove per language, in each of the 120 orders to apply them in.

    A: fewer than 200 words; B: less than half of the words different; C: more than 3 % capitals;
    D: a symbol of markup or code; E: the text of a document with a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "lang", text.alias("text"), words.alias("words"))
    n_words, characters = F.size("words"), F.length("text")
    rules = [n_words < 200, 100 * F.size(F.array_distinct("words")) < 50 * n_words,
             100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * characters, F.col("text").rlike("[#$%&*|]")]
    labels = read_table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit_orders(filter_audit.count_failures(documents, rules, labels), "ABCDE", ["good", "toxic"])


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of those that differ from it in a few bits."""
    return simhash.fingerprint_groups(read_table(spark, tables_dir, "documents"))
