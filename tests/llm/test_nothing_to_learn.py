"""Tables without any language or label."""

import corpus_pipeline
from gaslake.llm.jobs import document_languages
from tests.llm.cases import documents


def test_documents_without_any_language(spark, scratch_dir):
    docs = documents(spark, ["some words", None, "more words"]).drop("lang").selectExpr("*", "cast(null as string) as lang")
    for name, rows in (("unlabelled", docs), ("empty", docs.limit(0))):
        rows.write.parquet(f"{scratch_dir}/{name}/documents.parquet")
        found = document_languages(spark, f"{scratch_dir}/{name}").collect()
        assert [(r["lang_pred"], r["score"]) for r in found] == [("und", 0.0)] * rows.count()


def test_quality_stage_keeps_all_documents_without_labels(spark, scratch_dir):
    docs = documents(spark, ["some words", None, "more words"])
    labels = spark.createDataFrame([(1, None, 0), (99, 1, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.keep_good(spark, docs, scratch_dir).count() == 3
