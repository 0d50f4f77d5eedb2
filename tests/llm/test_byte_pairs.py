import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from gaslake.llm.byte_pairs import IDS, BytePairs, decode_texts, encode_texts, read_vocabulary
from gaslake.llm.jobs import token_ids
from tests.llm.cases import DOCS, documents, made_up_text, odd_texts


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def pairs(vocabulary):
    return BytePairs(vocabulary)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def made_up_texts():
    rng = random.Random(21)
    yield from (t or "" for t in odd_texts())
    yield from (made_up_text(rng, lang) for lang in ("en", "de", "es") for _ in range(20))
    for alphabet in (" \n\t\xa0　ab1!'sdé²", "aaab", "-=*_ ", "thein gos", "٣१Ⅷàßжщ中文字\U0001F600\x1c\x85", "՘\U00011de0 a1!"):
        yield from ("".join(rng.choices(alphabet, k=rng.randrange(1, 200))) for _ in range(60))
    yield "a<|endoftext|> b<|endoftext|><|endoftext|>'s <|endoftext|"
    yield "don't we'll I'M 'tis 12,345.67 https://example.org/?q=a%20b"


def test_ids_and_texts_equal_the_tokenizers_library(pairs, tokenizer):
    for text in made_up_texts():
        ids = np.frombuffer(pairs.encode(text), IDS)
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, text[:80]
        assert pairs.decode(ids).decode() == text == tokenizer.decode(expected, skip_special_tokens=False)


def test_every_token_encodes_as_itself(pairs):
    for number, token in enumerate(pairs.tokens):
        assert pairs.encode_piece(token.decode("latin-1")) == [number]


def test_compatible_pairs_are_those_that_merging_keeps(pairs):
    def merge(data: bytes) -> list[int]:
        found = list(data)
        while True:
            merges = [(pairs.merged[p], i) for i, p in enumerate(zip(found, found[1:])) if p in pairs.merged]
            if not merges:
                return found
            token, at = min(merges)
            found[at:at + 2] = [token]

    rng = random.Random(22)
    for _ in range(3000):
        left, right = rng.randrange(2000), rng.randrange(2000)
        assert pairs.compatible(left, right) == (merge(pairs.tokens[left] + pairs.tokens[right]) == [left, right])


def test_table_with_odd_rows(spark, vocabulary):
    docs = documents(spark, odd_texts()).union(spark.createDataFrame([(None, "no id", None, None)] * 2, DOCS))
    # Columns named like the results are ignored.
    encoded = encode_texts(docs.selectExpr("*", "'x' as n_tokens", "1 as token_ids"), vocabulary)
    assert encoded.columns == ["doc_id", "n_tokens", "token_ids"]
    found = sorted(((r["doc_id"] is None, r["doc_id"] or 0, r["text"]) for r in decode_texts(encoded, vocabulary).collect()))
    expected = [(False, i, t or "") for i, t in enumerate(odd_texts())] + [(True, 0, "no id")] * 2
    assert found == expected
    assert decode_texts(encode_texts(docs.limit(0), vocabulary), vocabulary).count() == 0


def test_ids_that_no_text_gives(spark, vocabulary, pairs):
    cut = pairs.encode("é"[:1])
    half = np.frombuffer(pairs.encode("\U0001F600"), IDS)[:1].tobytes()
    rows = spark.createDataFrame([(1, None), (2, cut), (3, half), (4, np.array([10**6, 50256], IDS).tobytes())],
                                 "doc_id long, token_ids binary")
    found = {r["doc_id"]: r["text"] for r in decode_texts(rows, vocabulary).collect()}
    assert found == {1: "", 2: "é", 3: "�", 4: "<|endoftext|>"}


def test_digests_of_all_documents(spark, data_dir, tokenizer):
    tables = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for row in docs:
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((row["doc_id"], len(ids), hashlib.sha256(np.array(ids, IDS).tobytes()).hexdigest(),
                         hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(tuple, token_ids(spark, tables).collect()), key=str) == sorted(expected, key=str)
