"""Every stage of the pipeline by itself, on rows that are hard to tell apart."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = "score string, n_words string, spans string, size string, language int, kept string, id string, number string"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars int, {CLASHING}"
PASSAGE = "the quick brown fox jumps over the lazy dog near the river bank at noon"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: ids that are repeated with other texts or missing, copies, NULL and empty texts."""
    english = "the people of this town were walking along the old road when the rain began and nobody had brought a coat"
    french = "les gens de cette ville marchaient le long de la vieille route quand la pluie a commencé et personne n'avait de manteau"
    texts = [(1, english), (1, french), (1, english), (None, french + " hier"), (None, "un homme seul regardait la mer sans rien dire à son ami"),
             (2, None), (None, None), (3, ""), (4, f"{english} {PASSAGE}"), (5, "write to the man in the town at ann@example.com or call the old number of the people")]
    more = [(10 + k, f"{(english, french)[k % 2]} {' '.join(f'{w}{k}' for w in ('north', 'south', 'east', 'west', 'up', 'down', 'left', 'right'))}") for k in range(12)]
    rows = [(i, t, None if i is None else "fr" if t and " la " in t else "en", ("a", None, "b")[k % 3], 0, *["s", "n", "p", "z", 7, "k", "i", "m"])
            for k, (i, t) in enumerate(texts + more)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.createDataFrame(rows, SCHEMA).repartition(3), folder


def _kept(spark, stage, tables):
    docs, folder = tables
    out = stage(spark, docs, folder)
    assert out.columns[:len(docs.columns)] == docs.columns
    assert stage(spark, docs.limit(0), folder).count() == 0
    return out


def test_documents_of_unknown_language_go(spark, tables):
    kept = _kept(spark, corpus_pipeline.known_language, tables)
    assert kept.where("text is null or text = ''").count() == 0
    assert kept.count() >= 17


def test_one_row_of_each_group_of_copies_stays(spark, tables):
    docs, _ = tables
    kept = _kept(spark, corpus_pipeline.one_of_each, tables).collect()
    texts = [r.text for r in kept if r.text]
    assert len(texts) == len(set(texts))
    # The other text under a repeated id stays, and so do all rows without words.
    assert sum(r.doc_id == 1 for r in kept) >= 1 and sum(not r.text for r in kept) == docs.where("coalesce(text, '') = ''").count()
    assert any(t.startswith("un homme seul") for t in texts)


def test_documents_with_benchmark_passages_go(spark, tables):
    docs, _ = tables
    kept = _kept(spark, corpus_pipeline.without_benchmarks, tables)
    assert kept.count() == docs.count() - 1 and kept.where(F.col("text").contains(PASSAGE)).count() == 0


def test_personal_data_is_masked_and_all_rows_stay(spark, tables):
    docs, _ = tables
    masked = _kept(spark, corpus_pipeline.masked, tables)
    assert masked.count() == docs.count() and masked.where("text like '%<email>%' and n_chars = length(text)").count() == 1
    assert masked.where("text like '%@%'").count() == 0


def test_the_mix_keeps_columns_of_the_same_name_apart(spark, tables):
    mix = _kept(spark, corpus_pipeline.mixed, tables)
    assert mix.columns[-3:] == ["mix_size", "target", "taken"]
    assert mix.where("size != 'z' or taken <= 0").count() == 0 and mix.count() > 0
