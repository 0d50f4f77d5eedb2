import random

import numpy as np
import pyarrow as pa

from gaslake.llm import language, quality, toxicity
from gaslake.llm.jobs import document_languages
from gaslake.llm.labelled import labelled_sample
from gaslake.llm.text_bytes import SPACE, blocks
from tests.llm.cases import DOCS, documents, made_up_text, odd_texts

# Insults made up of syllables, so that no real ones are needed.
INSULTS = ["grobnak", "wuzzlet", "fikkerdop"]


def with_insults(rng, words):
    text = made_up_text(rng, words=words).split()
    for _ in range(1 + words // 20):
        text.insert(rng.randrange(len(text)), rng.choice(INSULTS))
    return " ".join(text)


def test_blocks_cover_every_text():
    texts = odd_texts() + ["ab cd ef " * 30]
    seen = [b""] * len(texts)
    for block in blocks(pa.chunked_array([texts[:4], texts[4:]]), 100):
        for row, piece in zip(block.rows, np.split(block.data, block.starts[1:])):
            assert piece[-1] == SPACE and len(piece) <= 101
            seen[row] += piece[:-1].tobytes()
    assert seen == [(t or "").encode() for t in texts]


def test_toxicity_finds_held_out_and_misspelt_insults(spark):
    rng = random.Random(12)
    clean = [made_up_text(rng, words=rng.randrange(20, 80)) for _ in range(400)]
    toxic = [with_insults(rng, rng.randrange(20, 80)) for _ in range(400)]
    model = toxicity.train(clean[:300] + toxic[:300], [0] * 300 + [1] * 300)
    scores = model.score(pa.array(toxic[300:] + clean[300:]))
    assert (scores[:100] >= 0.5).mean() > 0.9 and (scores[100:] < 0.5).mean() > 0.9
    assert model.score(pa.array(["the grobnaak and wuzlet ing"]))[0] > 0.5
    found = toxicity.score_toxicity(documents(spark, odd_texts()), model).collect()
    assert len(found) == len(odd_texts()) and all(0 <= r["score"] <= 1 for r in found)


def test_trees_split_on_statistics(spark):
    rng = random.Random(13)
    good = [made_up_text(rng, words=rng.randrange(20, 80)) for _ in range(300)]
    bad = [" ".join(w + rng.choice(["###", "!!"]) for w in t.upper().split()) for t in good]
    rows = quality.statistics(pa.array(good + bad))
    truth = np.repeat([1.0, 0.0], 300)
    model = quality.train(rows[::2], truth[::2])
    assert ((model.score(rows[1::2]) >= 0.7) == truth[1::2]).mean() > 0.97
    found = quality.score_quality(documents(spark, odd_texts()), model).collect()
    assert len(found) == len(odd_texts()) and all(0 <= r["score"] <= 1 for r in found)
    assert quality.statistics(pa.array([], pa.string())).shape == (0, len(quality.FEATURES))


def test_a_sample_is_described_where_it_lies(spark):
    sample = spark.createDataFrame([(t, i % 2) for i, t in enumerate(odd_texts())], "text string, label int").coalesce(1)
    rows = quality.described(sample).collect()
    assert np.array_equal([r["statistics"] for r in rows], quality.statistics(pa.array(odd_texts(), pa.string())))
    assert [r["label"] for r in rows] == [i % 2 for i in range(len(rows))]
    assert quality.described(sample.limit(0)).collect() == []


def test_statistics_of_a_text():
    row = dict(zip(quality.FEATURES, quality.statistics(pa.array(["Aa aa b1!"]))[0]))
    assert np.isclose(row["upper"], 1 / 9) and np.isclose(row["exclamation"], 1 / 9)
    assert np.isclose(row["word_length"], 2) and np.isclose(row["repeats_last_word"], 1 / 3)
    assert np.isclose(row["distinct_words"], 2 / 3) and np.isclose(row["log_words"], np.log(4))


def test_forward_backward_equals_all_labellings():
    rng = np.random.default_rng(14)
    scores, first, moves = rng.normal(size=(1, 4, 3)), rng.normal(size=3), rng.normal(size=(3, 3))
    want = np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        weight = np.exp(first[path[0]] + sum(scores[0, t, k] for t, k in enumerate(path))
                        + sum(moves[a, b] for a, b in zip(path, path[1:])))
        for t, k in enumerate(path):
            want[t, k] += weight
    inside = np.ones((1, 4), bool)
    chance, moved = language.forward_backward(scores, inside, first, moves, count_moves=True)
    assert np.allclose(chance[0], want / want.sum(1, keepdims=True), atol=1e-5)
    assert np.isclose(moved.sum(), 3)


def test_words_are_labelled_as_one_sequence_however_long():
    rng = np.random.default_rng(19)
    moves = np.log(np.full((3, 3), 0.005) + np.eye(3) * 0.985)
    model = language.LanguageModel(["a", "b", "c"], np.zeros(0), np.zeros(0), rng.normal(size=3), moves)
    sizes = [1, 32, 33, 500, 64, 7]
    # Most words say nothing, so what a word far away says decides.
    scores = (rng.normal(size=(sum(sizes), 3)) * 4 * (rng.random((sum(sizes), 1)) < 0.02)).astype(np.float32)
    found = model.label(scores, np.repeat(np.arange(len(sizes)), sizes))
    for piece, got in zip(np.split(scores, np.cumsum(sizes)[:-1]), np.split(found, np.cumsum(sizes)[:-1])):
        whole, _ = language.forward_backward(piece[None], np.ones((1, len(piece)), bool), model.first, moves)
        assert np.allclose(got, whole[0], atol=1e-3)


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(15)
    texts = [(made_up_text(rng, k, 40), k) for k in ("en", "de", "es") for _ in range(120)]
    rng.shuffle(texts)
    model = language.train([t for t, _ in texts[:250]], [k for _, k in texts[:250]])
    shares = model.shares(pa.array([t for t, _ in texts[250:]]))
    assert np.mean([model.languages[i] == k for i, (_, k) in zip(shares.argmax(1), texts[250:])]) > 0.97
    half = model.shares(pa.array([made_up_text(rng, "en", 100) + " " + made_up_text(rng, "es", 100)]))[0]
    assert abs(half[model.languages.index("en")] - 0.5) < 0.1 and abs(half[model.languages.index("es")] - 0.5) < 0.1
    odd = odd_texts() + ["123 -- — \U0001F600"]
    found = language.predict_language(documents(spark, odd), model).collect()
    for row, text in zip(sorted(found), odd):
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= row["score"] <= 1


def test_sample_is_bounded_and_skips_missing_labels(spark):
    docs = documents(spark, ["a", "b", "c", "d", None, "x" * 30_000])
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, None), (3, 0), (4, 0), (5, 0)], "doc_id long, toxic int")
    rows = labelled_sample(docs, labels, "toxic", 1).collect()
    assert {r["label"] for r in rows} <= {0, 1} and len(rows) <= 2
    assert len(labelled_sample(docs, labels, "toxic", 10).collect()) == 3


def test_long_texts_neither_use_up_nor_empty_a_label(spark):
    docs = documents(spark, ["x" * 30] * 20 + ["y" * 5] + ["z" * 30] * 3)
    labels = spark.createDataFrame([(i, int(i > 20)) for i in range(24)], "doc_id long, toxic int")
    rows = labelled_sample(docs, labels, "toxic", 2, max_chars=10).collect()
    assert sorted((r["label"], r["text"]) for r in rows) == [(0, "y" * 5), (1, "z" * 10), (1, "z" * 10)]
    rows = labelled_sample(docs, labels, "toxic", 2, max_chars=10, whole=True).collect()
    assert sorted(len(r["text"]) for r in rows) == [5, 30, 30]


def test_every_language_is_learned(spark, scratch_dir):
    rng = random.Random(17)
    # Seventy made-up languages with twelve words each.
    words = {f"l{k:02}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)] for k in range(70)}
    rows = [(i, " ".join(rng.choices(words[k], k=15)), k, "web") for i, k in enumerate(sorted(words) * 10)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r["doc_id"]: r["lang_pred"] for r in document_languages(spark, scratch_dir).collect()}
    assert set(found.values()) == set(words)
    assert np.mean([found[i] == k for i, _, k, _ in rows]) > 0.95
