"""Stretches of a text that repeat a phrase over and over.

A run is a stretch of words in which every word equals the one a fixed number
of words (the period) before it.  Looking for each period in a whole document
at once takes time that grows with the square of its length, so documents are
cut into overlapping tiles, with longer tiles for longer periods.  In a tile,
Z-functions from evenly spaced boundaries tell for all periods together how far
the repetition reaches to both sides.  The pieces found are brought together by
document and period, and pieces that touch become one run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaslake.llm.identity import identity

WORDS = r"[^\x20\x09-\x0D]+"
# A run repeats its phrase four times at least and has six words at least.
LEAST_REPEATS, LEAST_WORDS = 4, 6
# Boundaries stand as far apart as the shortest period of their octave.  Octaves up to this spacing share
# tiles; every later octave has its own, twice as long as those of the octave before.
FIRST_SPACING = 512
# A tile's own words, in spacings; beside them it holds two spacings before and four behind.
CORE = 8
BEFORE, BEHIND = 2, 4
# Word pairs that are compared at a time.
PAIRS = 1 << 20

PIECES = "doc_id {kind}, text_hash long, period int, start int, stop int"


def z_function(words: Sequence[int]) -> list[int]:
    """For every place, how many words from there on equal the words at the beginning."""
    n = len(words)
    z = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        size = min(z[i - left], right - i) if i < right else 0
        while i + size < n and words[size] == words[i + size]:
            size += 1
        if i + size > right:
            left, right = i, i + size
        z[i] = size
    return z


def pieces_at(words: list[int], boundary: int, spacing: int) -> Iterator[tuple[int, int, int]]:
    """Repetition around a boundary, as (period, start, stop) for periods of one octave.

    Every word from start up to stop equals the one a period behind it, and
    the boundary has a spacing of such words on both sides at least.  Pieces
    end two spacings from the boundary; the next boundary's continue them.  A
    period whose phrase is itself a repetition is left out, since the shorter
    period gives the same run.
    """
    first, last = max(boundary - 2 * spacing, 0), min(boundary + 2 * spacing, len(words))
    ahead = z_function(words[boundary:boundary + 4 * spacing])
    # Backwards, the words before the boundary are compared with those before the place a period later.
    behind = z_function([*words[first:boundary][::-1], -1, *words[first:last][::-1]])
    shortest = 1
    for period in range(spacing, min(2 * spacing, last - boundary + 1, len(ahead))):
        while shortest < period and shortest + ahead[shortest] < period:
            shortest += 1
        if shortest < period and period % shortest == 0:
            continue
        after = min(ahead[period], 2 * spacing)
        before = behind[last - first - period + 1]
        if after >= spacing and before >= spacing:
            yield period, boundary - before, boundary + after


def likely_boundaries(codes: np.ndarray, first: np.ndarray, last: np.ndarray, place: np.ndarray, spacing: int) -> np.ndarray:
    """Boundaries with a period of the octave at which some words around them repeat.

    ``place`` are boundaries in ``codes``, and ``first`` and ``last`` the ends
    of the tile of each.  Only these few need a Z-function.
    """
    inside = (place - spacing >= first) & (place + 2 * spacing <= last)
    place, last = place[inside], last[inside]
    periods = np.arange(spacing, 2 * spacing)
    found = []
    for part in range(0, len(place), max(PAIRS // spacing, 1)):
        at, end = place[part:part + max(PAIRS // spacing, 1)], last[part:part + max(PAIRS // spacing, 1)]
        partner = at[:, None] + periods
        hit = (partner + spacing <= end[:, None]) & (codes[at][:, None] == codes[np.minimum(partner, len(codes) - 1)])
        row, period = np.nonzero(hit)
        here, period = at[row], period + spacing
        for shift in {-1, *(spacing * k // 8 for k in range(-8, 8))} - {0}:
            same = codes[here + shift] == codes[here + shift + period]
            here, period = here[same], period[same]
        found.append(np.unique(here))
    return np.concatenate(found) if found else place


def tile_pieces(tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Pieces of runs in tiles of (doc_id, text_hash, spacing, start, skipped, words)."""
    lists = tiles.column("words")
    offsets = np.asarray(lists.offsets, np.int64) - lists.offsets[0].as_py()
    words = lists.flatten().dictionary_encode()
    codes = np.asarray(words.indices, np.int64)
    spacings = np.asarray(tiles.column("spacing"))
    starts, skipped = np.asarray(tiles.column("start"), np.int64), np.asarray(tiles.column("skipped"), np.int64)
    sizes = np.diff(offsets)
    rows: list[tuple[int, int, int, int]] = []
    for top in np.unique(spacings).tolist():
        spacing = 1 if top == FIRST_SPACING else top
        while spacing <= top:
            tile = np.flatnonzero((spacings == top) & (sizes >= LEAST_REPEATS * spacing))
            # Boundaries are multiples of the spacing in the document, whatever tile they fall into.
            low = -(-(starts[tile] + skipped[tile]) // spacing)
            high = -(-np.minimum(starts[tile] + skipped[tile] + CORE * top, starts[tile] + sizes[tile]) // spacing)
            count = np.maximum(high - low, 0)
            of = np.repeat(np.arange(len(tile)), count)
            number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            shift = offsets[tile] - starts[tile]
            place = (low[of] + number) * spacing + shift[of]
            likely = likely_boundaries(codes, offsets[tile][of], offsets[tile + 1][of], place, spacing)
            owner = np.searchsorted(offsets, likely, "right") - 1
            for of_tile in np.split(likely, np.flatnonzero(np.diff(owner)) + 1) if len(likely) else []:
                row = int(np.searchsorted(offsets, of_tile[0], "right")) - 1
                text = codes[offsets[row]:offsets[row + 1]].tolist()
                # Pieces of one period that touch are joined here already.
                open_pieces: dict[int, tuple[int, int]] = {}
                for boundary in of_tile.tolist():
                    for period, start, stop in pieces_at(text, boundary - int(offsets[row]), spacing):
                        held = open_pieces.get(period)
                        if held and start <= held[1]:
                            start, stop = min(held[0], start), max(held[1], stop)
                        elif held:
                            rows.append((row, period, *held))
                        open_pieces[period] = start, stop
                rows += [(row, period, *piece) for period, piece in open_pieces.items()]
            spacing *= 2
    found = np.array(rows, np.int64).reshape(-1, 4)
    of, place = pa.array(found[:, 0]), starts[found[:, 0]]
    return pa.RecordBatch.from_arrays(
        [tiles.column("doc_id").take(of), tiles.column("text_hash").take(of), pa.array(found[:, 1], pa.int32()),
         pa.array(found[:, 2] + place, pa.int32()), pa.array(found[:, 3] + place, pa.int32())],
        ["doc_id", "text_hash", "period", "start", "stop"])


def _tiles(words: Column) -> Column:
    """A document's words as an array of (spacing, start, skipped, words)."""
    n = F.size(words)
    # Octaves whose shortest period fits a run of this many words; short documents have the first tiles only.
    octaves = F.greatest(F.floor(F.log2(n / F.lit(LEAST_REPEATS * FIRST_SPACING))), F.lit(0)).cast("int")

    def of_octave(octave: Column) -> Column:
        spacing = (F.lit(FIRST_SPACING) * F.pow(F.lit(2), octave)).cast("int")
        core = spacing * CORE

        def tile(at: Column) -> Column:
            skipped = F.least(at, spacing * BEFORE)
            return F.struct(
                spacing.alias("spacing"), (at - skipped).alias("start"), skipped.alias("skipped"),
                F.slice(words, at - skipped + 1, skipped + core + spacing * BEHIND).alias("words"))

        return F.transform(F.sequence(F.lit(0), n - 1, core), tile)

    return F.when(n >= LEAST_WORDS, F.flatten(F.transform(F.sequence(F.lit(0), octaves), of_octave)))


def _joined(pieces: DataFrame, by: list[str]) -> DataFrame:
    """Pieces of one group that overlap or touch, as one."""
    along = Window.partitionBy(*by).orderBy("start", "stop")
    reached = F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("start") > reached), 1).otherwise(0)
    numbered = pieces.withColumn("_begins", begins).withColumn("_no", F.sum("_begins").over(along))
    return numbered.groupBy(*by, "_no").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("_no")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every whole text and the text without its repeats, as (doc_id, runs, collapsed).

    ``runs`` is an array of (start, length, period) in words, sorted.  A run
    repeats its shortest period LEAST_REPEATS times at least, has LEAST_WORDS
    words at least and cannot be extended.  ``collapsed`` are the words that no run contains
    after its first period, joined by one space.

    Every input row gives a row, repeated rows and null ids included.  Null,
    empty and short texts have no runs; an empty table gives an empty result,
    and other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORDS), F.lit(0))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words.alias("words"))
    tiles = texts.select("doc_id", "text_hash", F.explode(_tiles(F.col("words"))).alias("t")).select(
        "doc_id", "text_hash", "t.*")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield tile_pieces(batch)

    pieces = tiles.mapInArrow(run, PIECES.format(kind=kind))
    length = F.col("stop") - F.col("start") + F.col("period")
    runs = _joined(pieces, ["doc_id", "text_hash", "period"]).withColumn("length", length).where(
        (F.col("length") >= LEAST_REPEATS * F.col("period")) & (F.col("length") >= LEAST_WORDS))

    # What a run drops begins behind its first period; the words between dropped stretches stay.
    by_document = ["doc_id", "text_hash"]
    along = Window.partitionBy(*by_document).orderBy("_from", "period")
    dropped = runs.withColumn("_from", F.col("start") + F.col("period")).withColumn("_to", F.col("start") + F.col("length"))
    kept_from = F.coalesce(F.max("_to").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    gap = F.when(F.col("_from") > F.col("_kept_from"), F.struct("_kept_from", (F.col("_from") - F.col("_kept_from")).alias("size")))
    found = dropped.withColumn("_kept_from", kept_from).groupBy(*by_document).agg(
        F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"),
        F.array_sort(F.collect_list(gap)).alias("_gaps"), F.max("_to").alias("_end"))
    found = found.select(F.struct(*by_document).alias("_identity"), "runs", "_gaps", "_end")

    joined = docs.select("doc_id", "text", identity().alias("_identity")).join(found, "_identity", "left")
    again = joined.withColumn("_words", words)
    stays = F.concat(
        F.flatten(F.transform("_gaps", lambda g: F.slice("_words", g["_kept_from"] + 1, g["size"]))),
        F.slice("_words", F.col("_end") + 1, F.greatest(F.size("_words") - F.col("_end"), F.lit(0))))
    return again.select(
        "doc_id", F.coalesce("runs", F.array().cast("array<struct<start:int,length:int,period:int>>")).alias("runs"),
        F.array_join(F.coalesce(stays, "_words"), " ").alias("collapsed"))
