import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gaslake.llm.mixing import mix, rake
from tests.llm.cases import DOCS, documents, made_up_text, odd_texts


def test_raked_tokens_meet_every_margin(spark):
    cells = spark.createDataFrame(
        [(s, g, t) for s, row in {"a": [900, 50], "b": [30, 20], None: [10, 40]}.items() for g, t in zip("xy", row)],
        "source string, lang string, tokens long")
    targets = {
        "source": spark.createDataFrame([("a", 0.5), ("b", 0.2), (None, 0.3)], "source string, share double"),
        "lang": spark.createDataFrame([("x", 0.4), ("y", 0.6)], "lang string, share double"),
    }
    fitted = rake(cells, targets, tolerance=1e-6)
    for by, target in targets.items():
        got = {r[0]: r[1] for r in fitted.groupBy(by).agg(F.sum(F.expr("tokens * factor")) / 1050).collect()}
        assert all(abs(got[r[by]] - r["share"]) < 1e-4 for r in target.collect())


def test_sampled_tokens_follow_the_probabilities(spark):
    rng = random.Random(9)
    rows = [(i, made_up_text(rng, words=30), "en" if i % 4 else "de", "big" if i % 10 else "small") for i in range(4000)]
    mixed = mix(spark.createDataFrame(rows, DOCS), power=0.5)
    assert mixed.count() == 4000
    kept = {r["source"]: r["share"] for r in mixed.groupBy("source").agg(
        F.avg(F.col("sampled").cast("int")).alias("share")).collect()}
    chance = {r["source"]: r["share"] for r in mixed.groupBy("source").agg(F.avg("probability").alias("share")).collect()}
    assert all(abs(kept[s] - chance[s]) < 0.06 for s in kept)
    counted = {r["source"]: r["times"] for r in mixed.groupBy("source").agg(F.avg("weight").alias("times")).collect()}
    assert counted["small"] > 2 * counted["big"]


def test_a_rare_source_does_not_thin_out_the_others(spark):
    rng = random.Random(10)
    rows = [(i, made_up_text(rng, words=30), "en" if i % 4 else "de", "big" if i % 10 else "small") for i in range(2000)]
    rows.append((2000, "only three words", "nl", "rare"))
    mixed = mix(spark.createDataFrame(rows, DOCS), power=0.5).cache()
    sums = {r["source"]: r for r in mixed.groupBy("source").agg(
        F.sum("tokens").alias("tokens"), F.sum(F.col("tokens") * F.col("weight")).alias("counted"),
        F.avg(F.col("sampled").cast("int")).alias("kept")).collect()}
    assert sums["rare"]["kept"] == sums["small"]["kept"] == 1 and sums["big"]["kept"] > 0.7
    wanted, total = sum(r["tokens"] ** 0.5 for r in sums.values()), sum(r["tokens"] for r in sums.values())
    for r in sums.values():
        assert abs(r["counted"] / total - r["tokens"] ** 0.5 / wanted) < 0.03
    half = mix(spark.createDataFrame(rows, DOCS), budget=total // 2)
    assert abs(half.agg(F.sum(F.col("tokens") * F.col("weight"))).first()[0] / total - 0.5) < 0.04


def test_documents_without_an_id_are_drawn_one_by_one(spark):
    rng = random.Random(12)
    docs = spark.createDataFrame([(None, made_up_text(rng, words=30), "en", "web") for _ in range(400)], DOCS)
    mixed = mix(docs.unionByName(docs), budget=12_000)
    kept = [r["n"] for r in mixed.where("sampled").groupBy("text").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert 140 < len(kept) < 260 and set(kept) == {2}


def test_odd_rows(spark):
    assert mix(documents(spark, [])).count() == 0
    docs = documents(spark, odd_texts()).withColumn("source", F.when(F.col("doc_id") > 3, F.col("source")))
    mixed = mix(docs.withColumn("tokens", F.lit("clash")))
    assert mixed.count() == len(odd_texts())
    assert mixed.where("probability is null or probability > 1 or sampled is null").count() == 0


def test_a_mix_meets_given_shares(spark):
    rng = random.Random(13)
    rows = [(i, made_up_text(rng, words=20), rng.choice(["en", "en", "de"]), rng.choice(["a", "a", "b", None]), i % 3)
            for i in range(6000)]
    docs = spark.createDataFrame(rows, f"{DOCS}, subject int")
    sources = spark.createDataFrame([("a", 0.2), ("b", 0.5), (None, 0.3)], "source string, share double")
    topics = spark.createDataFrame([(0, 0.7), (1, 0.3)], "topic int, share double")
    mixed = mix(docs, targets={"source": sources, "topic": topics}, topic=F.col("subject")).cache()
    counted = F.sum(F.col("tokens") * F.col("weight"))
    total = mixed.agg(counted).first()[0]
    for by, want in (("source", {"a": 0.2, "b": 0.5, None: 0.3}), ("topic", {0: 0.7, 1: 0.3, 2: 0.0})):
        got = {r[0]: r[1] / total for r in mixed.groupBy(by).agg(counted).collect()}
        assert got == pytest.approx(want, abs=0.02)
    absent = spark.createDataFrame([("a", 0.5), ("absent", 0.5)], "source string, share double")
    with pytest.raises(ValueError, match="shares of source"):
        mix(docs, targets={"source": absent})
    assert mix(docs.limit(0), targets={"source": absent}).count() == 0


def test_the_mixing_stage_keeps_columns_of_the_documents(spark):
    rows = [(i, "some words", "en", "web", "own", -1, "x") for i in range(20)]
    docs = spark.createDataFrame(rows, f"{DOCS}, topic string, tokens int, sampled string")
    kept = corpus_pipeline.keep_mix(spark, docs, "")
    assert kept.columns == [*docs.columns, "weight"]
    assert {tuple(r)[4:7] for r in kept.collect()} == {("own", -1, "x")}
