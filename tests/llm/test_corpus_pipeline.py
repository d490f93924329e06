"""The stages on the smallest tables: what each one drops, and that it keeps the columns."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from conftest import plan_text
from recengine.llm import quality


def test_stages_take_effect(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    items = [r.text for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    counts = [documents.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, documents, sf0001).checkpoint()
        assert result.schema.names == documents.schema.names
        rows = result.collect()
        counts.append(len(rows))
        if name == "near copies":
            assert len({r.text for r in rows}) == len(rows)
        if name == "benchmark leaks":
            assert not any(item in r.text for r in rows for item in items)
        documents = result
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.4 * counts[0]
    listed = corpus_pipeline.STAGES[-1][1](spark, documents, sf0001)
    assert listed.count() == counts[-1] == documents.count()


def test_odd_documents_pass_all_stages(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_copies_that_share_four_fifths_of_their_shingles_go(spark):
    # Made-up texts of 200 words; a copy with four other words shares 176 of 216 shingles, or 81%.
    texts = [[f"w{pair}x{n}" for n in range(200)] for pair in range(40)]
    copies = [[f"new{n}" if n in (20, 60, 100, 140) else word for n, word in enumerate(text)] for text in texts]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts + copies)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, documents, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(40))


def test_columns_with_any_names_stay_as_they_are(spark, sf0001):
    names = ("copy", "copies", "taken_id", "score", "score_", "quality_score", "place", "document", "label", "kept", "size")
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").select("*", *(F.lit(name).alias(name) for name in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, sf0001).checkpoint()
        assert {tuple(r) for r in documents.select(*names).distinct().collect()} == {names}
    assert corpus_pipeline.STAGES[-1][1](spark, documents, sf0001).count() == documents.count()


def test_copies_are_apart_in_token_files(spark):
    documents = spark.range(300).selectExpr("id div 3 as doc_id", "concat('text ', id div 3) as text")
    order = [r.doc_id for r in corpus_pipeline.write_token_files(spark, documents, "").orderBy("start").collect()]
    assert sorted(order) == [i // 3 for i in range(300)]
    assert sum(a == b for a, b in zip(order, order[1:])) < 20


def test_training_moves_the_sample_alone(spark, sf0001, monkeypatch):
    plans = []
    monkeypatch.setattr(type(spark.range(1)), "collect", lambda frame: plans.append(plan_text(frame)) or [])
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    labels = spark.createDataFrame([(i, 1) for i in range(50)], "doc_id long, label int")
    quality.train(documents.select("doc_id", "text").join(labels, "doc_id"))
    assert "Exchange" in plans[0] and "Coalesce" not in plans[0]
