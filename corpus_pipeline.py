"""From crawled documents to a training mix, in five stages.

Every stage takes the documents that the one before kept and decides on all of them. Its
result is written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import decontamination, language_id, near_duplicates, private_data, source_mixing
from carelens.llm.graphs import stored
from carelens.llm.queries import word_count
from carelens.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5


def _packed(docs: DataFrame) -> DataFrame:
    """The id, text and source of each row, and the whole row as ``document``.

    Whatever columns a table has besides, their names can't clash with those an operator adds.
    """
    return docs.select("doc_id", "text", "source", F.struct("*").alias("document"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; the model learns from those with a ``lang``."""
    model = language_id.train(docs.select("doc_id", "text", "lang"))
    told = language_id.identify_languages(_packed(docs), model, keep=["document"])
    return told.where((F.col("language") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; those without words all stay.

    Rows are numbered first, so that repeated and missing ids don't matter.
    """
    numbered = stored(_packed(docs).select("text", "document", F.monotonically_increasing_id().alias("number")), "numbered")
    groups = near_duplicates.near_duplicate_groups(numbered, id_column="number")
    dropped = stored(groups.where(~F.col("kept")).select("number"), "dropped")
    return numbered.join(dropped, "number", "left_anti").select("document.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    found = decontamination.find_contamination(_packed(docs), read_table(spark, sf_dir, "benchmark"), keep=["document"])
    return found.where("n_hit = 0").select("document.*")


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    found = private_data.find_private_data(_packed(docs), keep=["document"])
    text = private_data.mask(F.col("document.text"), F.col("spans"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked")}
    return found.select("document", text.alias("masked")).select(
        *[new.get(f.name, F.col("document")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the mix; ``taken`` says how many of their words to read, repeats counted.

    Added are ``size``, ``target`` and ``taken``, behind ``mix_`` where the documents have such a column.
    """
    mix = source_mixing.mix_sources(_packed(docs).withColumn("size", word_count(F.col("text"))), keep=["document"])
    added = [F.col(c).alias(f"mix_{c}" if c in docs.columns else c) for c in ("size", "target", "taken")]
    return mix.where("taken > 0").select("document.*", *added)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("personal data", masked),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
