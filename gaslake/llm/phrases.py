"""Phrases whose words stand together more often than chance would have it.

Counting every sequence of words of a large corpus would move far more data
than the corpus holds, yet nearly all sequences are rare.  A sample therefore
proposes phrases first.  One pass over all texts then counts the proposed
phrases and their border, the smallest phrases that were not proposed; the
many on the border count by a short code, which moves little data and never
gives too low a count.  Where something on the border turns out frequent after
all, a further pass counts it by name, together with the border around it, until
nothing new is found.  The result does not depend on the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaslake.session import new_work_path

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# 0: part of a word, 1: between words, 2: between pieces.
ROLE = np.zeros(256, np.uint8)
ROLE[list(BLANKS)] = 1
ROLE[list(PIECE_ENDS)] = 2

UNKNOWN_LANGUAGE = "und"
# Share of the documents that proposes phrases, and how often the sample must hold one.
SAMPLE_SHARE, SAMPLE_LEAST = 0.05, 2
# Bits of the filters that executors hold; a fuller filter only makes them count more than they need.
FILTER_BITS = 1 << 24
# Bits of a phrase's code, two places in the filter.  Where two phrases share a code, they are counted by name in vain.
CODE_BITS = 48
# Bytes of text that are counted together.
BLOCK_BYTES = 1 << 22

COUNTS = "code long, name string, n long"
# Stands between language and phrase in a name; neither words nor languages hold it.
NAME_GAP = "\t"


@dataclass
class Filter:
    """A set of phrases by their codes, in two bits each: it may hold more than was put in, never less."""

    bits: np.ndarray

    def holds(self, codes: np.ndarray, among: np.ndarray | None = None) -> np.ndarray:
        """Which of the codes are in the set; only those ``among`` are looked up, the others are not."""
        at = np.arange(len(codes)) if among is None else np.flatnonzero(among)
        for shift in (0, CODE_BITS // 2):
            place = codes[at] >> np.uint64(shift) & np.uint64(len(self.bits) * 64 - 1)
            at = at[(self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)]
        found = np.zeros(len(codes), bool)
        found[at] = True
        return found


def phrase_filter(phrases: DataFrame, bits: int = FILTER_BITS) -> Filter:
    """The filter of a table of phrases; only its bits reach Spark's driver, ``bits`` / 8 bytes at most."""
    places = phrases.select(F.explode(F.array(F.col("code"), F.shiftrightunsigned("code", CODE_BITS // 2))).alias("place")).select(
        F.col("place").bitwiseAND(bits - 1).alias("place"))
    filled = places.groupBy(F.shiftright("place", 6).alias("part")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
    found = np.zeros(bits // 64, np.uint64)
    found[filled["part"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return Filter(found)


def _blocks(texts: list[bytes]) -> Iterator[bytes]:
    """Texts joined to blocks, with a piece's end behind each; a long text is cut where a piece ends."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        while text:
            part = text
            if len(text) > BLOCK_BYTES:
                cut = max(text.rfind(bytes([end]), 0, BLOCK_BYTES) for end in PIECE_ENDS)
                if cut < 0:
                    cut = min((at for end in PIECE_ENDS if (at := text.find(bytes([end]), BLOCK_BYTES)) >= 0), default=len(text))
                part = text[:cut + 1]
            text = text[len(part):]
            held.append(part)
            size += len(part)
            if size >= BLOCK_BYTES:
                yield b"\n".join(held) + b"\n"
                held, size = [], 0
    if held:
        yield b"\n".join(held) + b"\n"


def count_phrases(
    lang: str, block: bytes, longest: int, known: Filter | None, fresh: Filter | None, number: int,
) -> Iterator[pa.RecordBatch]:
    """Phrases in a block of texts with their counts, as batches of COUNTS.

    ``fresh`` phrases count by name.  Phrases on their border count by code:
    those that are not fresh themselves, but whose parts without the last and
    without the first word are all ``known`` and one of them fresh.  Single
    words are on the border in the first pass (``number`` 1), which also gives
    the number of all words, under the name without a phrase.  Each pass has
    settled phrases of one more word, which then leave the border.  From the third
    pass on little is left on the border, so its longest phrases count by name
    at once.  Without filters every phrase counts by code.
    """
    data = LOWER[np.frombuffer(block, np.uint8)]
    role = ROLE[data]
    inside = np.concatenate(([False], role == 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data[role == 0])).dictionary_encode()
    ids, texts = words.indices.to_numpy().astype(np.int64), words.dictionary
    piece = np.searchsorted(np.flatnonzero(role == 2), starts).astype(np.int32)
    del data, role, inside, edges, starts, sizes

    def rows(codes: np.ndarray, n: np.ndarray, phrases: pa.Array | None = None) -> pa.RecordBatch:
        names = pa.nulls(len(n), pa.string()) if phrases is None else pc.binary_join_element_wise(lang, phrases, NAME_GAP)
        return pa.RecordBatch.from_arrays(
            [pa.array((codes & np.uint64((1 << CODE_BITS) - 1)).view(np.int64)), names, pa.array(n.astype(np.int64))], ["code", "name", "n"])

    seed = xxhash.xxh32_intdigest(lang)
    code_of_word = np.array([xxhash.xxh64_intdigest(w, seed) for w in texts.to_pylist()], np.uint64)
    n_of_word = np.bincount(ids, minlength=len(texts))
    named = np.zeros(len(texts), bool) if fresh is None else fresh.holds(code_of_word)
    yield rows(code_of_word[named], n_of_word[named], texts.filter(pa.array(named)))
    if number == 1:
        yield rows(np.zeros(1, np.uint64), np.array([len(ids)]), pa.array([""]))
        yield rows(code_of_word[~named], n_of_word[~named])

    # Of the phrases of the length reached so far: their codes, and whether they may be part of a longer one.
    codes = code_of_word[ids]
    is_known = np.ones(len(ids), bool) if known is None else known.holds(code_of_word)[ids]
    is_fresh = is_known if known is None else is_known & named[ids]
    for size in range(2, min(longest, len(ids)) + 1):
        whole = np.zeros(len(ids), bool)
        whole[:len(ids) - size + 1] = piece[size - 1:] == piece[:len(piece) - size + 1]
        whole &= is_known & np.roll(is_known, -1)
        border = whole & (is_fresh | np.roll(is_fresh, -1)) & (size >= number)
        codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + np.roll(code_of_word[ids], 1 - size)
        is_known = is_fresh = whole
        if fresh is not None:
            is_fresh = named = fresh.holds(codes, whole)
            if size < longest:
                is_known = known.holds(codes, whole)
            elif number >= 3:
                named = named | border
            border &= ~named
            at = np.flatnonzero(named)
            key = ids[at]
            for k in range(1, size):
                key = np.unique(key, return_inverse=True)[1] * len(texts) + ids[at + k]
            _, example, n = np.unique(key, return_index=True, return_counts=True)
            example = at[example]
            phrases = pc.binary_join_element_wise(*[texts.take(pa.array(ids[example + k])) for k in range(size)], " ")
            yield rows(codes[example], n, phrases)
        yield rows(*np.unique(codes[border], return_counts=True))


def _counts(
    texts: DataFrame, longest: int, known: Filter | None = None, fresh: Filter | None = None, number: int = 1,
) -> DataFrame:
    """Counts of the phrases that ``count_phrases`` takes, over all ``texts`` (lang, text)."""
    # The filters have a fixed size.
    held = texts.sparkSession.sparkContext.broadcast((known, fresh))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang")
            for lang in langs.unique().to_pylist():
                of_lang = batch.column("text").filter(pc.equal(langs, lang)).cast(pa.binary()).to_pylist()
                for block in _blocks(of_lang):
                    yield from count_phrases(lang, block, longest, *held.value, number)

    return texts.mapInArrow(run, COUNTS).groupBy("code", "name").agg(F.sum("n").alias("n"))


def frequent_phrases(
    docs: DataFrame, least: int, longest: int, share: float = SAMPLE_SHARE, sample_least: int = SAMPLE_LEAST,
) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times in their language, with exact counts.

    Returns lang, size, phrase and n; the phrase of size 0 counts all words of
    the language.  ``share`` and ``sample_least`` set what the sample proposes;
    they change the work, never the result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    fresh = known = phrase_filter(_counts(sample, longest).where(F.col("name").isNull() & (F.col("n") >= sample_least)))
    found = spark.createDataFrame([], COUNTS)
    for number in count(1):
        path = new_work_path(spark, "phrases")
        total = F.coalesce(F.col("name").endswith(NAME_GAP), F.lit(False))
        _counts(texts, longest, known, fresh, number).where((F.col("n") >= least) | total).write.parquet(path)
        counted = spark.read.schema(COUNTS).parquet(path)
        # Frequent after all, though neither the sample nor an earlier pass made it likely.
        missed = counted.where("name is null")
        found = found.unionByName(counted.where("name is not null"))
        if missed.isEmpty():
            break
        fresh = phrase_filter(missed)
        known = Filter(known.bits | fresh.bits)
    # A filter may let a phrase through that was counted before, with the same result.
    parts = F.split("name", NAME_GAP)
    return found.dropDuplicates(["name"]).select(
        parts[0].alias("lang"), F.when(parts[1] == "", 0).otherwise(F.size(F.split(parts[1], " "))).alias("size"),
        parts[1].alias("phrase"), "n")


def collocations(
    docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2_000, inside_percent: int = 50, **sampling: float,
) -> DataFrame:
    """The phrases of every language that hold together best.

    Texts are lower-cased (A-Z) and split into pieces at punctuation and line
    ends; a phrase lies within a piece.  A phrase of ``a`` occurrences cut into
    parts of ``l`` and ``r`` occurrences scores a million times a * a / (l * r),
    rounded down; its worst cut counts, the earliest of equals.  A phrase is
    left out if a longer one around it has ``inside_percent`` of its
    occurrences or more.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and
    score for the ``top`` phrases of each language.  A null language is
    "und"; null and empty texts hold no words, repeated rows count each time,
    other columns are ignored, and an empty table gives an empty result.
    """
    found = frequent_phrases(docs, least, longest, **sampling)
    words = F.split("phrase", " ")
    longer = found.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))

    def part(first: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", first, size), " ")

    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
        part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("1000000 * cast(a as decimal(15)) * cast(a as decimal(15)) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    around = longer.where("size > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("of")).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("of") + 1)).alias("from")).groupBy(
        "lang", part(F.col("from"), F.col("of")).alias("phrase")).agg(F.max("a").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < inside_percent * F.col("a")))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = found.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
