"""The stages of the corpus pipeline, on small rows made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.mark.parametrize("label", [None, "und"])
def test_unlabelled_texts_are_kept(spark, label):
    texts = ["a clean text", None, "12 34 !", "été"]
    docs = spark.createDataFrame([(i, t, label, "a") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 3}


def test_documents_in_other_languages_go(spark):
    """Two invented languages of different letters; a third of the texts is not labelled."""
    rows = [(i, " ".join(("abc" if i % 2 else "xyz")[j % 3] * 3 for j in range(i, i + 9)), ("one" if i % 2 else "two") if i % 3 else None, "a") for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, "12 !", "one", "a")], SCHEMA)
    everything = corpus_pipeline.known_language(spark, docs, "").collect()
    assert {r.doc_id: r.lang for r in everything} == {i: "one" if i % 2 else "two" for i in range(60)}
    assert everything[0].__fields__ == docs.columns
    wanted = corpus_pipeline.known_language(spark, docs, "", wanted=["two"]).collect()
    assert {r.doc_id for r in wanted} == set(range(0, 60, 2))


def test_documents_that_share_an_id_are_judged_apart(spark, tmp_path):
    quoted = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    spark.createDataFrame([(1, quoted)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, quoted), (None, "a clean text"), (7, quoted + " more"), (7, "another clean text")]
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {rows[1], rows[3]}


def test_one_document_of_each_group_is_kept(spark):
    rows = [(3, "the same text"), (3, "some other text"), (2, "the same text"), (2, "the same text"), (None, "the same text"), (None, "no id"), (None, "no id"), (4, None)]
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([rows[1], rows[2], rows[5], rows[7]], key=str)


def test_all_stages(spark, tmp_path, small_dir):
    """On the sample, whose benchmark an empty corpus is then run against."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, small_dir)
    assert found.columns == [*docs.columns, "shard", "slot"]
    rows = found.select("doc_id", "source", "shard", "slot").collect()
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.select("doc_id").collect()} and len(rows) > 100
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows))) for s in range(8))
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{small_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
