"""A document is judged by itself, whatever documents stand beside it."""

from carelens.llm import line_quality


def test_phrases_do_not_run_on_into_the_next_document(spark):
    # Made-up texts whose ends and beginnings form a notice together.
    words = " ".join(f"word{k}" for k in range(60))
    texts = [f"{words} and privacy ", f"policy {words}.", "", f"{words} terms of", f" use {words}.", None, f"Our privacy policy {words}.", f"privacy policy\n{words}."]
    rows = list(enumerate(texts))
    together = line_quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    apart = line_quality.clean_lines(spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(8))
    found = sorted(map(tuple, together.collect()))
    assert found == sorted(map(tuple, apart.collect()))
    assert {r[0]: r[together.columns.index("n_failed_lines")] for r in found} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 1, 7: 1}
