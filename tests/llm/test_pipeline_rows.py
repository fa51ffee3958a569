"""Every stage of the corpus pipeline decides by row and leaves other columns alone."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from .test_operators import prose


@pytest.fixture
def corpus(spark, tmp_path):
    """A folder with a benchmark of one passage, which is also the text of some documents."""
    spark.createDataFrame([("q1", prose(900, 30))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def with_clashes(docs):
    """Documents with columns named as those that operators add."""
    names = ["n_words", "spans", "key", "own", "_row", "kept"]
    return docs.withColumns({"n_chars": F.length("text"), **{c: F.concat(F.lit(c), F.col("text")) for c in names}})


def test_clean_documents_survive_others_of_their_id(spark, texts, corpus):
    docs = with_clashes(texts((None, prose(900, 30), "a"), (None, prose(1, 80), "a"), (7, prose(900, 30), "a"), (7, prose(2, 80), "a")))
    left = corpus_pipeline.unseen_benchmarks(spark, docs, corpus)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted(map(tuple, docs.where("n_chars > 300").collect()), key=str)


def test_one_of_each_text_stays_whatever_the_ids(spark, texts, corpus):
    same, other = prose(3, 80), prose(4, 80)
    docs = with_clashes(texts((None, same, "a"), (None, same, "a"), (5, same, "b"), (5, same, "b"), (5, other, "b"), (None, other + " more", "a"), (None, None, None), (None, "", None)))
    left = corpus_pipeline.one_of_each(spark, docs, corpus)
    assert left.columns == docs.columns
    assert sorted((r.text or "")[:200] for r in left.collect()) == sorted(["", "", same[:200], other[:200]])


@pytest.mark.parametrize("stage", [corpus_pipeline.good_quality, corpus_pipeline.mixed])
def test_other_columns_pass_through(spark, texts, corpus, stage):
    docs = with_clashes(texts(*((i, prose(i, 80), "a") for i in range(6))))
    left = stage(spark, docs, corpus)
    assert left.columns == docs.columns and left.schema["n_chars"] == docs.schema["n_chars"]
    own = {r.doc_id: r for r in docs.collect()}
    rows = left.collect()
    assert rows
    for r in rows:
        assert (r.spans, r.n_words, r.own) == (own[r.doc_id].spans, own[r.doc_id].n_words, own[r.doc_id].own) and r.n_chars == len(r.text)


def test_tables_of_the_bare_columns(spark, texts, corpus):
    docs = texts(*((i, prose(i, 80), "a") for i in range(4)))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, corpus).columns == docs.columns
        assert stage(spark, docs.limit(0), corpus).count() == 0
