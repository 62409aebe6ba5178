"""Stages of the corpus pipeline."""

import corpus_pipeline
from tests.llm.helpers import prose


def test_language_stage_keeps_an_unlabelled_corpus(spark):
    texts = [prose(1, 30), "12 + 3!", None, "", "\u00c9", prose(2, 30, "yy")]
    rows = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, rows, "")
    assert kept.columns == rows.columns
    assert {(r.doc_id, r.lang) for r in kept.collect()} == {(0, None), (4, None), (5, None)}


def test_language_stage_names_missing_languages_only(spark):
    rows = [(i, prose(i, 40, language), language) for i, language in enumerate(["xx", "yy"] * 20)]
    rows += [(100, prose(100, 40, "yy"), None), (101, prose(101, 40, "xx"), None), (102, prose(102, 40, "xx"), "yy"), (103, "7", "xx")]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    found = {r.doc_id: r.lang for r in kept.collect()}
    assert len(found) == 43 and [found[i] for i in (0, 1, 100, 101, 102)] == ["xx", "yy", "yy", "xx", "yy"]


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    words = prose(1, 80).split()
    near = " ".join(words[:-1] + ["other"])
    texts = [" ".join(words), near, " ".join(words), prose(2, 80), None, ""]
    rows = spark.createDataFrame([(i % 4, text) for i, text in enumerate(texts)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, rows, "")
    assert kept.columns == rows.columns
    found = [r.text for r in kept.collect()]
    assert len(found) == 4 and sum(t in (texts[0], near) for t in found) == 1 and {texts[3], None, ""} <= set(found)


def test_benchmark_and_personal_data_stages(spark, scratch):
    item = prose(3, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    # The address is made up for the test.
    texts = [f"{prose(4, 30)} {item}", "Write to jo.doe@mail.example today", None]
    rows = spark.createDataFrame([(i, text, len(text or "")) for i, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    clean = corpus_pipeline.drop_benchmark_passages(spark, rows, scratch)
    assert clean.columns == rows.columns and {r.doc_id for r in clean.collect()} == {1, 2}
    hidden = {r.doc_id: r for r in corpus_pipeline.hide_personal_data(spark, clean, scratch).collect()}
    assert "jo.doe@mail.example" not in hidden[1].text and hidden[1].text.startswith("Write to ")
    assert hidden[1].n_chars == len(hidden[1].text) and hidden[2].text is None
