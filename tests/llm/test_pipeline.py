"""The corpus pipeline from documents to sequences."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import ODD_TEXTS


def test_stages_keep_columns_and_drop_only_what_they_judge(spark, sf001, documents):
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, sf001).cache()
        assert docs.columns == documents.columns, name
        assert 0.8 * before.count() < docs.count() <= before.count(), name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_odd_documents_pass_through(spark, sf001):
    rows = [(i, t, "en", "s", None) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001).cache()
    assert {r["doc_id"] for r in docs.collect()} == {3, 6, 7, 8, 9}


def test_each_stage_drops_the_documents_it_judges(spark, sf001, documents):
    """Documents made up for the test, put beside real ones: each must go in the stage meant for it."""
    english = documents.where("lang = 'en' and n_chars > 2000").orderBy("doc_id").first()["text"]
    words = sorted({w for w in english.split() if w.isalpha()})[:60]
    passage = "The first part of it stands here. A second part follows the first. Then the third part ends it."
    made_up = {
        -1: ("Το κείμενο αυτό είναι γραμμένο σε άλλη γλώσσα", "language"),
        -2: ("12 34 56", "language"),
        -4: (" ".join(words), None),
        -3: (" ".join([*words[:-1], "other"]), "near duplicates"),
        -6: (passage, None),
        -5: (passage, "repeated passages"),
    }
    rows = spark.createDataFrame([(i, t) for i, (t, _) in made_up.items()], "doc_id bigint, text string")
    docs = documents.unionByName(rows, allowMissingColumns=True)
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        left = {r["doc_id"] for r in docs.select("doc_id").collect()}
        gone |= {i: name for i in made_up if i not in left and i not in gone}
    assert gone == {i: stage for i, (_, stage) in made_up.items() if stage}
