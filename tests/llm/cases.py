"""Texts made up for the tests of corpus operators, odd ones among them."""

import random

DOCS = "doc_id long, text string, lang string, source string"
SYLLABLES = {"en": ["the", "ing", "and", "wh", "ous", "th", "er"], "de": ["sch", "ung", "ein", "keit", "ü", "pf"],
             "es": ["ción", "que", "ado", "ll", "ñ", "os"]}


def made_up_text(rng: random.Random, lang: str = "en", words: int = 40) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


def odd_texts() -> list[str | None]:
    return [None, "", " \t\n", "a", "!!!", "x" * 50_000, "word " * 20_000, "éè \U0001F600 İſ K",
            "same text here", "same text here", "\x00\x01 odd\x1fbytes"]


def documents(spark, texts, **columns):
    rows = [(i, t, "en", f"src{i % 3}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
