"""The whole way from documents to sequences, on made-up texts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def test_stages_keep_columns_and_clean_documents(spark, documents, texts):
    docs = documents.union(documents.where("doc_id in (3, 105)")).union(documents.where("doc_id = 4").withColumn("doc_id", F.lit(None)))
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == documents.columns + ["position"] * (name == "source mix")
        rows = docs.select("doc_id", "text").collect()
        kept[name] = {r.doc_id: r.text for r in rows}
        if name in ("near duplicates", "repeated passages"):
            assert len(rows) == len(kept[name]) and None not in kept[name]
    assert set(texts) - set(kept["language"]) == {105, 106, 107, 117, 118, 119}
    assert set(range(60, 75)).isdisjoint(kept["near duplicates"])
    assert all(kept["near duplicates"][i] == texts[i] for i in range(20, 60))
    assert all(kept["repeated passages"][i] == texts[i] for i in range(20, 60))
    assert len(kept["repeated passages"][96]) < len(texts[96]) / 2
    assert set(kept["source mix"]) <= set(kept["repeated passages"])
    pieces = pipeline.STAGES[-1][1](spark, docs, "")
    assert pieces.where("start = 0").count() == docs.count()


def test_empty_documents(spark, nothing):
    docs = nothing
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0


def test_unlabelled_documents_stay(spark, documents, texts):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    rows = pipeline.with_known_language(spark, unlabelled, "").collect()
    assert sorted(r.doc_id for r in rows) == sorted(set(texts) - {105, 106, 107, 117, 118, 119})
    assert {r.lang for r in rows} == {None}
    undetermined = documents.withColumn("lang", F.lit("und"))
    assert pipeline.with_known_language(spark, undetermined, "").count() == len(rows)


@pytest.mark.parametrize("doc_id", ["cast(null as long)", "7L", "id"])
def test_documents_without_an_id_of_their_own_are_mixed_each_for_itself(spark, doc_id):
    docs = spark.range(80).selectExpr(
        f"{doc_id} as doc_id", "concat('text ', id) as text", "'en' as lang",
        "if(id < 40, 'a', 'b') as source", "length(concat('text ', id)) as n_chars")
    clean = pipeline.without_passages_seen_earlier(spark, docs, "")
    assert sorted(clean.collect()) == sorted(docs.collect())
    # source a wants 5 parts of 240 words and b 2: a gives 80 words twice, b the other 80
    found = Counter((r.source, r.text) for r in pipeline.mixed_by_source(spark, docs, "").collect())
    assert found == {("a" if i < 40 else "b", f"text {i}"): 2 if i < 40 else 1 for i in range(80)}


@pytest.mark.parametrize("doc_id", [None, 7])
def test_one_of_equal_rows_stays(spark, documents, doc_id):
    docs = documents.where("doc_id in (1, 2, 3)").withColumn("doc_id", F.lit(doc_id).cast("long"))
    once = pipeline.one_of_each_group(spark, docs.union(docs).union(docs), "")
    assert sorted(r.text for r in once.collect()) == sorted(r.text for r in docs.collect())


def test_texts_are_copied_only_where_ids_are_missing_or_repeated(spark, tmp_path):
    path = str(tmp_path / "documents")
    spark.range(5, 45, 2).selectExpr("id as doc_id", "concat('text ', id) as text").write.parquet(path)
    docs = spark.read.parquet(path)
    own = pipeline.numbered(docs)
    assert sorted(own.inputFiles()) == sorted(docs.inputFiles())
    assert all(r.row == r.doc.doc_id for r in own.collect())
    for odd in (docs.union(docs), docs.selectExpr("nullif(doc_id, 7) as doc_id", "text")):
        rows = pipeline.numbered(odd).orderBy("row").collect()
        assert [r.row for r in rows] == list(range(1, odd.count() + 1))
        ids = [r.doc.doc_id for r in rows]
        assert ids == sorted(ids, key=lambda i: (i is None, i))
