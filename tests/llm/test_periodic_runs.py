import random
import re

import pytest

from gaslake.llm.periodic_runs import periodic_runs, z_function
from tests.llm.cases import DOCS, documents, odd_texts


def brute_force(text):
    """Runs and kept words, found by trying every period at every place."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, runs = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= max(6, 4 * period):
                runs.setdefault((start, length), period)  # the shortest period comes first
            start = stop + 1
    found = sorted((start, length, period) for (start, length), period in runs.items())
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return found, " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_repetition(rng):
    """Words of a small alphabet, with phrases repeated here and there, some of them damaged."""
    words = []
    for _ in range(rng.randrange(1, 6)):
        phrase = rng.choices("abcdefgh"[:rng.randrange(1, 9)], k=rng.choice([1, 2, 3, 5, 8, 17, 40, 130]))
        words += (phrase * rng.randrange(1, 9))[:rng.randrange(1, 900)]
        words += rng.choices("abxyz", k=rng.randrange(4))
        if rng.random() < 0.2:
            words[rng.randrange(len(words))] = "odd"
    return rng.choice([" ", "\n", " \t "]).join(words)


def found_in(spark, texts):
    rows = periodic_runs(documents(spark, texts)).collect()
    by_id = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in rows}
    assert len(by_id) == len(rows) == len(texts)
    return [by_id[i] for i in range(len(texts))]


def test_z_function():
    assert z_function([1, 1, 2, 1, 1, 2, 1]) == [7, 1, 0, 4, 1, 0, 1]


def test_runs_equal_brute_force(spark):
    rng = random.Random(31)
    texts = [made_up_repetition(rng) for _ in range(300)]
    for text, found in zip(texts, found_in(spark, texts)):
        assert found == brute_force(text), text[:200]


def test_long_periods_span_tiles(spark):
    rng = random.Random(32)
    texts, expected = [], []
    for period in (500, 700, 1024, 1500, 2047, 3001):
        phrase = [f"w{rng.randrange(10**6)}" for _ in range(period)]
        before = [f"v{rng.randrange(10**6)}" for _ in range(rng.randrange(5000))]
        repeated = (phrase * 6)[:period * 5 + rng.randrange(period)]
        texts.append(" ".join([*before, *repeated, "end"]))
        expected.append(([(len(before), len(repeated), period)], " ".join([*before, *phrase, "end"])))
    # A single word over a long text is one run, not one for every period.
    texts.append("word " * 60_000)
    expected.append(([(0, 60_000, 1)], "word"))
    assert found_in(spark, texts) == expected


def test_odd_rows(spark):
    texts = [*odd_texts(), "a b " * 3, "a a a a a", "a a a a a a"]
    assert found_in(spark, texts) == [brute_force(t) if t != "word " * 20_000 else ([(0, 20_000, 1)], "word") for t in texts]
    shared = spark.createDataFrame(
        [(1, "x " * 9, None, None), (1, "x " * 9, None, None), (1, "other", None, None), (None, "y " * 7, None, None)], DOCS)
    rows = periodic_runs(shared.selectExpr("*", "1 as period", "2 as start", "'w' as words", "3 as runs")).collect()
    assert sorted((r["doc_id"] or 0, r["collapsed"], len(r["runs"])) for r in rows) == [
        (0, "y", 1), (1, "other", 0), (1, "x", 1), (1, "x", 1)]
    assert periodic_runs(shared.limit(0)).count() == 0
