"""Documents and vectors whose ids are repeated or missing, and repeated rows."""

import random
from collections import Counter

import corpus_pipeline
from gaslake.llm.decontamination import contamination
from gaslake.llm.embeddings import near_vectors
from gaslake.llm.secrets import find_secrets, span_text
from tests.llm.cases import DOCS, made_up_text

# The credential is made up for the test.
SECRET = "password=hunter2hunter"


def test_secrets_of_documents_that_share_an_id(spark):
    texts = [(1, SECRET), (1, "  " + SECRET), (1, SECRET), (None, SECRET + " " + SECRET), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in texts], DOCS)
    found = Counter((r[0], r[1]) for r in find_secrets(docs).select("doc_id", span_text("spans")).collect())
    assert found == {(1, "assign:0:22"): 2, (1, "assign:2:24"): 1, (None, "assign:0:22,assign:23:45"): 1, (None, ""): 2}


def test_benchmark_hits_of_documents_that_share_an_id(spark):
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    texts = [(1, "one two three four"), (1, "other words"), (1, "other words"), (None, "a one two three"), (None, None)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in texts], DOCS)
    found = Counter((r["doc_id"], r["n_words"], r["n_hit"]) for r in contamination(docs, items).collect())
    assert found == {(1, 4, 3): 1, (1, 2, 0): 2, (None, 4, 3): 1, (None, 0, 0): 1}


def test_vectors_with_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.01]), (None, [1.0, 0.0]), (3, [0.0, 1.0])]
    table = spark.createDataFrame([(i, v, "a") for i, v in rows], "vec_id long, embedding array<double>, label string")
    found = Counter(tuple(r) for r in near_vectors(table).collect())
    assert found == {(1, 1, 1, True): 2, (2, 1, 1, False): 1, (None, 0, None, True): 1, (3, 0, 3, True): 1}


def test_stages_keep_documents_that_share_an_id(spark, scratch_dir):
    rng = random.Random(21)
    texts = [made_up_text(rng, words=80) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts[:30])] + [(0, texts[30]), (None, texts[31]), (None, texts[32])]
    docs = spark.createDataFrame([(i, t, "en", "web", 7) for i, t in rows + rows[:3]], f"{DOCS}, text_hash int")
    spark.createDataFrame([(1, texts[35])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    once, all_rows = Counter(rows), Counter(rows + rows[:3])
    for name, want in (("near_duplicates", once), ("decontamination", all_rows), ("sharding", all_rows)):
        kept = stages[name](spark, docs, scratch_dir)
        assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == want, name
        assert kept.columns[:5] == docs.columns
