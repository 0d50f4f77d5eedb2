"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

Fingerprints are found through an inverted index on byte positions.  A
difference of k bits touches at most k of the eight bytes, so near
fingerprints share at least 8 - k positional bytes.  The index has one list
for every choice of 8 - k positions and every value of those bytes: two
fingerprints meet in a list exactly when the count of their shared positional
bytes reaches that minimum.  Within a list only the k remaining bytes vary,
so a list holds at most 256^k different fingerprints however large the corpus
or a group of copies is, and each member looks its neighbours up instead of
being compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaslake.llm.components import component_labels
from gaslake.session import new_work_path

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased and words are split at ASCII white space.  A bit is 1
    if it is set in over half of the shingles' hashes, repeats included.  A
    text with fewer words than a shingle has one shingle of all its words; a
    text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    width = min(shingle, len(words))
    starts = (ends - sizes + 1)[:len(words) - width + 1]
    ends = ends[width - 1:]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        some = slice(i, i + SHINGLES_AT_ONCE)
        pieces = map(line.__getitem__, map(slice, starts[some].tolist(), ends[some].tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(HASH_SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, print) for every row of (doc_id, text), whole texts; null texts have no words."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, print long")


def _neighbours(prints: np.ndarray, lists: np.ndarray, free: np.ndarray, bits: int) -> Iterator[tuple]:
    """Pairs of ``prints`` in one list that differ in at most ``bits`` bits.

    ``prints`` are sorted by list and unique within it; ``free`` has the byte
    positions each row's list leaves open.
    """
    again = np.concatenate(([False], lists[1:] == lists[:-1]))
    shared = again | np.concatenate((again[1:], [False]))
    prints, free, lists = prints[shared], free[shared], np.cumsum(~again)[shared]
    octets = prints.view(np.uint8).reshape(-1, 8)
    rest = np.zeros(len(prints), np.int64)
    for k in range(bits):
        rest = rest << 8 | octets[np.arange(len(prints)), free[:, k]]
    code = lists.astype(np.int64) << (8 * bits) | rest
    order = np.argsort(code)
    ranked = code[order]
    for n in range(1, bits + 1):
        for flipped in combinations(range(8 * bits), n):
            target = code ^ sum(1 << b for b in flipped)
            at = np.searchsorted(ranked, target)
            at[at == len(ranked)] = 0
            # Each pair once, from the side with the smaller code.
            found = (ranked[at] == target) & (code < target) if len(ranked) else np.zeros(0, bool)
            yield prints[found], prints[order[at[found]]]


def near_prints(prints: DataFrame, bits: int) -> DataFrame:
    """All pairs (a, b) of the distinct fingerprints ``print`` that differ in 1 to ``bits`` bits."""
    opened = list(combinations(range(8), bits))
    masks = [sum(0xFF << 8 * p for p in range(8) if p not in free) for free in opened]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in signed]))
                             .alias("opened", "shared"))
    postings = postings.repartition("opened", "shared").sortWithinPartitions("opened", "shared")
    free = np.array(opened)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64) for _ in range(3)]

        def pairs(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            print_, opened_, shared = columns
            lists = np.cumsum(np.concatenate(
                ([0], (opened_[1:] != opened_[:-1]) | (shared[1:] != shared[:-1])))[:len(print_)])
            found = list(zip(*_neighbours(print_, lists, free[opened_], bits)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in found], ["a", "b"])

        for batch in filter(len, batches):
            columns = [np.concatenate((h, c.to_numpy(zero_copy_only=False))) for h, c in zip(held, batch.columns)]
            # The last list may go on in the next batch.
            last = (columns[1] == columns[1][-1]) & (columns[2] == columns[2][-1])
            held = [c[last] for c in columns]
            yield from pairs([c[~last] for c in columns])
        yield from pairs(held)

    return postings.select("print", F.col("opened").cast("long"), "shared").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by differences of at most ``bits`` bits.

    Returns (doc_id, fingerprint, component_id): the fingerprint as 16 hex
    digits and the smallest doc_id reachable over links.  Texts without words
    share fingerprint 0 and are linked like any other.  Equal fingerprints
    are one node of the graph, so copies are never paired with each other.
    A repeated doc_id gives a row each time it occurs; an empty table gives
    an empty result; other columns are ignored.
    """
    if not 1 <= bits <= 3:
        raise ValueError("bits must be 1, 2 or 3")
    spark = docs.sparkSession
    path = new_work_path(spark, "simhash")
    fingerprints(docs, shingle).write.parquet(path)
    prints = spark.read.parquet(path)
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("first_doc"))
    groups = component_labels(near_prints(nodes.select("print"), bits), "simhash-links")
    linked = nodes.join(groups, nodes["print"] == groups["id"], "left").select(
        "print", "first_doc", F.coalesce("component", "print").alias("component"))
    smallest = linked.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = linked.join(smallest, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
