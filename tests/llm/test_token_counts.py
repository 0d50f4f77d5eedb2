import random

import pytest
from pyspark.sql import functions as F

from gaslake.llm.token_counts import (
    EDITS_TYPE, TokenTree, count_edited, count_segments, leaves, read_ranks, token_counter,
)
from tests.llm.cases import made_up_text, odd_texts


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def test_leaves_have_as_many_tokens_as_the_text(ranks):
    count, rng = token_counter(ranks), random.Random(10)
    texts = [x or "" for x in odd_texts()] + ["a  b \n c   ", "  x", " " * 99 + "y", "tab\t 's 12 3!? don't   z"]
    texts += ["".join(rng.choices(" \n\tab1!'sé　", k=300)) for _ in range(50)]
    for text in texts:
        for size in (1, 7, 64):
            assert "".join(leaves(text, size)) == text
        assert TokenTree(text, count, 8).tokens[1] == count(text)


def test_edits_give_the_counts_of_the_edited_text(ranks):
    count, rng = token_counter(ranks), random.Random(11)
    for _ in range(60):
        text = made_up_text(rng, words=rng.randrange(0, 60)) if rng.random() < 0.9 else ""
        tree = TokenTree(text, count, 16)
        for _ in range(12):
            start = rng.randrange(len(text) + 1)
            end = min(len(text), start + rng.choice([0, 1, 3, 40]))
            new = rng.choice(["", " ", "x", "  ", "new words ", "\n", "'s", "5"])
            text = text[:start] + new + text[end:]
            tree.edit(start, end, new)
            assert (tree.tokens[1], tree.chars[1]) == (count(text), len(text))


def test_only_touched_regions_are_encoded(ranks):
    tree = TokenTree("some words " * 5000, token_counter(ranks))
    tree.edit(20_000, 20_004, "other")
    assert 0 < tree.encoded < 2000


def test_table_with_odd_rows(spark, ranks):
    edits = "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>"
    rows = [(1, None, None), (2, "one two", [(0, 3, "three")]), (3, "one", [None, (None, None, None), (99, 120, " more")]),
            (4, "", [(0, 0, "a b")])]
    found = {r["doc_id"]: r for r in count_edited(spark.createDataFrame(rows, edits), ranks).collect()}
    assert [found[i]["chars_after"] for i in (1, 2, 3, 4)] == [0, 9, 8, 3]
    assert found[1]["tokens_after"] == 0
    assert count_edited(spark.createDataFrame([], edits), ranks).count() == 0


def test_a_long_insertion_is_cut_into_segments(ranks):
    count = token_counter(ranks)
    text, new = "some words " * 50, "many more words " * 20_000
    tree = TokenTree(text, count)
    tree.edit(100, 100, new)
    text = text[:100] + new + text[100:]
    before = tree.encoded
    tree.edit(150_000, 150_003, "x y")
    text = text[:150_000] + "x y" + text[150_003:]
    assert tree.encoded - before < 2000
    assert tree.tokens[1] == count(text) and "".join(tree.texts) == text
    assert [sum(x) for x in zip(*tree.segments)] == [len(text), count(text)]


def test_later_edits_start_from_kept_segments(spark, ranks, scratch_dir):
    count, rng = token_counter(ranks), random.Random(18)
    texts = odd_texts() + [made_up_text(rng, words=4000), "\U0001F600 \u00e9 " * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    count_segments(docs, ranks).write.parquet(f"{scratch_dir}/0")
    for turn, (start, end, new) in enumerate([(700, 705, "first"), (0, 0, "second "), (900, 4000, "")], 1):
        edits = F.array(F.struct(F.lit(start).alias("start"), F.lit(end).alias("end"), F.lit(new).alias("text")))
        kept = spark.read.parquet(f"{scratch_dir}/{turn - 1}").select("doc_id", "text", "segments")
        count_edited(kept.withColumn("edits", edits.cast(EDITS_TYPE)), ranks).write.parquet(f"{scratch_dir}/{turn}")
        before = texts
        texts = [(t or "")[:start] + new + (t or "")[max(start, end):] for t in texts]
        for r in spark.read.parquet(f"{scratch_dir}/{turn}").collect():
            old, text = before[r["doc_id"]] or "", texts[r["doc_id"]]
            assert r["text"] == text
            assert (r["tokens_before"], r["tokens_after"], r["chars_after"]) == (count(old), count(text), len(text))
    first = spark.read.parquet(f"{scratch_dir}/1").where(F.col("doc_id") == len(texts) - 2).first()
    assert 0 < first["chars_encoded"] < 2000


def test_segments_of_another_text_are_not_used(spark, ranks):
    rows = [(1, "one two three", [(3, 9)], None)]
    kind = f"doc_id long, text string, segments array<struct<chars:int,tokens:int>>, edits {EDITS_TYPE}"
    found = count_edited(spark.createDataFrame(rows, kind), ranks).first()
    assert found["tokens_after"] == token_counter(ranks)("one two three") and found["chars_encoded"] == 13
