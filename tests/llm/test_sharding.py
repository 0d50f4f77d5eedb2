import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaslake.llm.sharding import assign_shards, hilbert_index, text_cuts
from tests.llm.cases import DOCS, documents, made_up_text, odd_texts


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_in_single_steps(dims, bits):
    cells = np.stack([g.ravel() for g in np.meshgrid(*[np.arange(2 ** bits)] * dims)])
    place = hilbert_index(cells, bits)
    assert sorted(place) == list(range(2 ** (bits * dims)))
    walk = cells[:, np.argsort(place)]
    assert (np.abs(np.diff(walk, axis=1)).sum(0) == 1).all()


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(8)
    texts = [made_up_text(rng, words=rng.randrange(1, 80)) for _ in range(1500)]
    texts += texts[:100] + [texts[0]] * 700 + [t for t in odd_texts() if not t or len(t) < 100]
    found = assign_shards(documents(spark, texts)).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(len(texts)))
    slots, sizes, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in found:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
        homes[data].add(r["shard"])
    assert sorted(sizes) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(sizes.values()) / 16
    assert all(abs(s - mean) < 0.1 * mean for s in sizes.values())
    assert all(len(h) == 1 for data, h in homes.items() if data != texts[0].encode())


def test_empty_table_and_null_columns(spark):
    assert assign_shards(documents(spark, [])).count() == 0
    rows = [(1, None, None, None), (1, None, None, None), (2, "x", None, "s")]
    assert assign_shards(spark.createDataFrame(rows, DOCS)).count() == 3
    assert text_cuts(spark.createDataFrame(rows, DOCS), ["lang"], 4) == {"lang": []}


def test_sources_with_a_common_beginning_lie_in_separate_shards(spark):
    rng = random.Random(11)
    texts = [made_up_text(rng, words=20) for _ in range(1600)]
    rows = [(i, t, "en", f"https://www.example.org/{i % 16:02}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS)
    assert text_cuts(docs, ["source"], 4) == {"source": [f"https://www.example.org/{i:02}" for i in (4, 8, 12)]}
    homes = assign_shards(docs).join(docs, "doc_id").groupBy("source").agg(F.count_distinct("shard").alias("n")).collect()
    assert len(homes) == 16 and sum(r["n"] for r in homes) < 16 * 8


def test_copies_share_a_shard_up_to_the_given_part(spark):
    rng = random.Random(12)
    texts = [made_up_text(rng, words=20) for _ in range(300)]
    texts += [texts[i] for i in range(100) for _ in range(5)]
    docs = documents(spark, texts).withColumn("text", F.concat("text", F.lit("x" * 40_000)))  # very long texts
    for together, whole in ((0.5, True), (0.0, False)):
        homes = assign_shards(docs, 16, together).groupBy("text_crc32").agg(F.count_distinct("shard").alias("n"))
        assert (homes.agg(F.max("n")).first()[0] == 1) == whole
