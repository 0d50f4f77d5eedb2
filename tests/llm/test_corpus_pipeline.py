import random

import corpus_pipeline
from tests.llm.cases import documents, made_up_text, odd_texts


def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch_dir):
    rng = random.Random(16)
    good = [made_up_text(rng, words=200) for _ in range(300)]
    items = [(i, made_up_text(rng, words=30)) for i in range(5)]
    bad = [" ".join(w + "###" for w in made_up_text(rng, words=60).upper().split()) for _ in range(60)]
    leaked = [good[i] + " " + items[i % 5][1] for i in range(10)]
    texts = good + bad + leaked + good[:20] + odd_texts()
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in range(360) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    ids = set(range(len(texts)))
    assert not kept["quality"] & set(range(300, 360)) and kept["quality"] >= set(range(300))
    assert not kept["near_duplicates"] & set(range(370, 390)) and kept["near_duplicates"] >= set(range(300))
    assert not kept["decontamination"] & set(range(360, 370)) and kept["decontamination"] >= set(range(300))
    assert kept["mixing"] <= kept["decontamination"] <= ids
    assert kept["sharding"] == kept["mixing"] and docs.columns[-2:] == ["shard", "slot"]
