"""Byte-pair encoding and decoding of whole texts.

Merging pairs step by step takes a time that grows faster than the text.  The
encoder here gives the same tokens in linear time: it takes the longest token
at each place, found by an Aho-Corasick automaton, checks it against the token
before, and steps back to a shorter one where merging would not have left the
two side by side.  The decoder looks tokens up in one table of bytes.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaslake.llm.token_counts import leaves

# Letters and numbers assigned after Unicode 16, which the vocabulary's splitting rule takes for symbols.
LATER = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    r"\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f")
HAS_LATER = regex.compile(f"[{LATER}]")
# How a text is split before merging: contractions, then runs of letters, of numbers, of symbols and of white space.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
PIECES_WITH_LATER = regex.compile(
    rf"""(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?[\p{{L}}--[{LATER}]]+| ?[\p{{N}}--[{LATER}]]+"""
    rf"""| ?[[^\s\p{{L}}\p{{N}}]||[{LATER}]]+|\s+(?!\S)|\s+""")

# Long texts are split into pieces a part at a time.
PART_CHARS = 1 << 20
# Distinct pieces whose tokens are remembered.
MEMORY = 1 << 18
IDS = np.dtype("<u4")


def _byte_chars() -> dict[str, int]:
    """The characters that vocabulary files write bytes as: printable ones stand for themselves, the rest follow 255."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level vocabulary with its merges, from the JSON text of its file.

    Tokens are numbered here in the order of their merges, after the 256
    bytes; ``ids`` gives the vocabulary's own numbers.
    """

    def __init__(self, file_text: str) -> None:
        file = json.loads(file_text)
        vocabulary, chars = file["model"]["vocab"], _byte_chars()
        merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        names = [*sorted(chars, key=chars.get), *[left + right for left, right in merges]]
        number = {name: i for i, name in enumerate(names)}
        if len(number) < len(names):
            raise ValueError("the vocabulary merges different pairs into one token")
        self.tokens = [bytes(chars[c] for c in name) for name in names]
        self.parts = [(-1, -1)] * 256 + [(number[left], number[right]) for left, right in merges]
        self.merged = {pair: i for i, pair in enumerate(self.parts) if i >= 256}
        self.ids = [vocabulary[name] for name in names]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}

        longest = ahocorasick.Automaton()
        texts = [t.decode("latin-1") for t in self.tokens]
        known = {text: i for i, text in enumerate(texts)}
        for text, i in known.items():
            longest.add_word(text, i)
        longest.make_automaton()
        self.longest = longest
        # The next shorter token that each token begins with; single bytes have none.
        self.shorter = [next((known[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in known), -1) for t in texts]
        self.fits: dict[tuple[int, int], bool] = {}
        self.seen: dict[str, bytes] = {}

        ids = dict(zip(self.ids, self.tokens)) | {i: text.encode() for text, i in self.special.items()}
        by_id = [ids.get(i, b"") for i in range(max(ids) + 1)]
        # Every token's bytes in one table, with the place where each begins.
        self.table = np.frombuffer(b"".join(by_id), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(t) for t in by_id])))

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side.

        Their merges are undone, the latest first.  Merging would have joined
        the two parts that then meet if that merge came before the one undone.
        """
        undone = len(self.tokens)
        while True:
            if self.merged.get((left, right), undone) < undone:
                return False
            if max(left, right) < 256:
                return True
            if left > right:
                undone, left = left, self.parts[left][1]
            else:  # of equal pairs the left one merges first
                undone, right = right + 1, self.parts[right][0]

    def _fits(self, left: int, right: int) -> bool:
        found = self.fits.get((left, right))
        if found is None:
            if len(self.fits) >= MEMORY:
                self.fits.clear()
            found = self.fits[left, right] = self.compatible(left, right)
        return found

    def encode_piece(self, piece: str) -> list[int]:
        """Tokens of a piece, given as one character per byte."""
        found: list[int] = []
        at, closed = 0, set()
        token = next(self.longest.iter_long(piece))[1]
        while True:
            end = at + len(self.tokens[token])
            if end not in closed and (not found or self._fits(found[-1], token)):
                found.append(token)
                if end == len(piece):
                    return found
                at, token = end, next(self.longest.iter_long(piece, end))[1]
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:  # nothing fits from here on, so the token before must be shorter
                closed.add(at)
                token = found.pop()
                at -= len(self.tokens[token])

    def _encode_plain(self, text: str) -> Iterator[bytes]:
        for part in leaves(text, PART_CHARS):
            pieces = (PIECES_WITH_LATER if not part.isascii() and HAS_LATER.search(part) else PIECES).findall(part)
            if len(self.seen) >= MEMORY:
                self.seen.clear()
            for piece in set(pieces).difference(self.seen):
                tokens = self.encode_piece(piece.encode().decode("latin-1"))
                self.seen[piece] = np.array([self.ids[t] for t in tokens], IDS).tobytes()
            yield b"".join(map(self.seen.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as little-endian unsigned 32-bit integers."""
        parts = [text]
        if any(name in text for name in self.special):
            names = sorted(self.special, key=len, reverse=True)
            parts = regex.split(f"({'|'.join(map(regex.escape, names))})", text)
        return b"".join(
            np.array([self.special[part]], IDS).tobytes() if k % 2 else b"".join(self._encode_plain(part))
            for k, part in enumerate(parts) if part)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for; unknown ids stand for none."""
        found = []
        for part in np.split(ids, range(PART_CHARS, len(ids), PART_CHARS)):
            part = np.minimum(part, len(self.offsets) - 1).astype(np.int64)
            first = self.offsets[part]
            sizes = self.offsets[np.minimum(part + 1, len(self.offsets) - 1)] - first
            before = np.cumsum(sizes) - sizes
            found.append(self.table[np.arange(sizes.sum()) + np.repeat(first - before, sizes)].tobytes())
        return b"".join(found)


@lru_cache(maxsize=1)
def _byte_pairs(file_text: str) -> BytePairs:
    # A Python worker serves many tasks; it prepares the vocabulary once.
    return BytePairs(file_text)


def read_vocabulary(path: str | None = None) -> str:
    """The JSON text of a byte-level vocabulary file.

    Without a path it is byte_bpe_50k.json in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text, as (doc_id, n_tokens, token_ids).

    ``token_ids`` is binary: little-endian unsigned 32-bit integers, as
    training loaders map them into memory.  ``vocabulary`` comes from
    ``read_vocabulary``; texts in the form of its added tokens become those
    tokens.  Null and empty texts have no tokens.  The result has a row per
    input row, repeated rows and null ids included; other columns are ignored,
    and an empty table gives an empty result.
    """
    # A vocabulary has a fixed size of a few megabytes.
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _byte_pairs(held.value)
        for batch in batches:
            ids = [pairs.encode(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(i) // IDS.itemsize for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "n_tokens", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, token_ids binary")


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``token_ids`` stand for.

    Bytes that are no valid UTF-8, which only cut or made-up ids give, become
    replacement characters, and ids outside the vocabulary nothing.  Null
    token_ids give an empty text.  A ``text`` column that is there already is replaced.
    """
    held = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    rows = encoded.drop("text").withColumn("text", F.lit(""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _byte_pairs(held.value)
        for batch in batches:
            texts = [pairs.decode(np.frombuffer(ids.as_py() or b"", IDS)).decode("utf-8", "replace")
                     for ids in batch.column("token_ids")]
            yield batch.set_column(batch.num_columns - 1, "text", pa.array(texts, pa.string()))

    return rows.mapInArrow(run, rows.schema)
