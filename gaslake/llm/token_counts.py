"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves at places where the tokenizer always begins a new
pre-token, so a text has as many tokens as its leaves together.  A tree over
the leaves sums characters and tokens.  An edit is located by characters,
only the leaves it touches and their neighbours at the edges are encoded
again, and the sums above them are updated.

Between edits a document keeps its leaves as ``segments``, the characters and
tokens of each in the order of the text.  They take a few bytes per leaf, and
later edits start from them instead of encoding the whole text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-pair vocabulary splits text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 512
SEGMENTS = pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))
SEGMENTS_TYPE = "array<struct<chars:int,tokens:int>>"
EDITS_TYPE = "array<struct<start:int,end:int,text:string>>"


def leaves(text: str, least: int = LEAF_CHARS) -> list[str]:
    """Cut a text before spaces that follow a non-space: no pre-token reaches over such a place."""
    found, start = [], 0
    at = text.find(" ", least)
    while at >= 0:
        if text[at - 1].isspace():
            at = text.find(" ", at + 1)
        else:
            found.append(text[start:at])
            start = at
            at = text.find(" ", at + least)
    return [*found, text[start:]]


class TokenTree:
    """A document's leaves with running sums of characters and tokens.

    Node 1 is the root, node k has the children 2k and 2k + 1, and the last
    ``width`` nodes are the leaves.  ``segments``, the (characters, tokens) of
    every leaf from an earlier tree of the same text, spare encoding it; if
    their characters do not add up to the text's, they are not used.
    """

    def __init__(self, text: str, count: Callable[[str], int], leaf_chars: int = LEAF_CHARS,
                 segments: Sequence[tuple[int, int]] | None = None) -> None:
        self.count, self.leaf_chars = count, leaf_chars
        self.encoded = 0
        self.built = segments is None or sum(chars for chars, _ in segments) != len(text)
        if self.built:
            found = self._counted(text)
        else:
            found, end = [], 0
            for chars, tokens in segments:
                found.append((text[end:end + chars], tokens))
                end += chars
        self._lay_out(found)

    def _counted(self, text: str) -> list[tuple[str, int]]:
        return [(leaf, self.count(leaf)) for leaf in leaves(text, self.leaf_chars) if leaf]

    def _lay_out(self, found: list[tuple[str, int]]) -> None:
        """Build the tree over leaves whose tokens are known."""
        self.width = 1 << max(len(found) - 1, 0).bit_length()
        found = found + [("", 0)] * (self.width - len(found))
        self.texts = [text for text, _ in found]
        self.chars = [0] * self.width + [len(text) for text in self.texts]
        self.tokens = [0] * self.width + [tokens for _, tokens in found]
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    @property
    def segments(self) -> list[tuple[int, int]]:
        """Characters and tokens of every leaf that is not empty."""
        return [x for x in zip(self.chars[self.width:], self.tokens[self.width:]) if x[0]]

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and where in the text the leaf begins."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if char >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` up to ``end``; both are moved into the text if they lie outside."""
        start = min(max(start, 0), self.chars[1])
        end = min(max(end, start), self.chars[1])
        # The characters beside the edit decide whether the cuts at its edges still hold.
        first, begin = self._leaf_at(max(start - 1, 0))
        last, _ = self._leaf_at(end)
        old = "".join(self.texts[first:last + 1])
        region = old[:start - begin] + new + old[end - begin:]
        self.encoded += len(region)
        # A region that has grown long is cut again.
        if len(region) > 2 * self.leaf_chars:
            found = self._counted(region)
        else:
            found = [(region, self.count(region))] if region else []
        free = last + 1 - first
        if len(found) > free:
            held = list(zip(self.texts, self.tokens[self.width:]))
            self._lay_out([x for x in held[:first] + found + held[last + 1:] if x[0]])
            return
        for leaf, (text, tokens) in enumerate(found + [("", 0)] * (free - len(found)), first):
            self.texts[leaf] = text
            self.chars[self.width + leaf] = len(text)
            self.tokens[self.width + leaf] = tokens
        low, high = (self.width + first) // 2, (self.width + last) // 2
        while low:
            for node in range(low, high + 1):
                self._add_up(node)
            low, high = low // 2, high // 2


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """A byte-pair vocabulary: a token in base 64 and its rank per line.

    Without a path it is byte_bpe_multi_50k.tiktoken in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    encoding = tiktoken.Encoding("vocabulary", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def count_segments(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, text, segments) for every row of (doc_id, text): what ``count_edited`` starts from.

    A text has as many tokens as its segments together.  Null and empty texts
    have no segments; other columns are ignored.
    """
    return count_edited(docs.select("doc_id", "text", F.lit(None).cast(EDITS_TYPE).alias("edits")), ranks).select(
        "doc_id", "text", "segments")


def count_edited(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token counts of (doc_id, text, edits) before and after the edits.

    ``edits`` is an array of (start, end, text), applied in order; positions
    are characters of the text as the edits before left it.  Returns doc_id,
    tokens_before, tokens_after, chars_after, chars_encoded, and the edited
    ``text`` with its ``segments``.  Give both to the next call with new
    edits, and it encodes only what these touch; a row without segments, or
    with those of a text of another length, is encoded as a whole first.
    ``chars_encoded`` has all characters that this call encoded.

    Null texts are empty and stay null without edits, null edits are none,
    and null fields of an edit are 0 or empty.  The result has a row per
    input row, none for an empty table; other columns are ignored.
    """
    # A vocabulary has a fixed size of a few megabytes.
    held = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["tokens_before", "tokens_after", "chars_after", "chars_encoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(held.value)
        for batch in batches:
            rows, texts, segments = [], [], []
            for text, edits, known in zip(*batch.columns[1:]):
                text, known = text.as_py(), known.as_py()
                tree = TokenTree(text or "", count, segments=known and [(s["chars"], s["tokens"]) for s in known])
                before = tree.tokens[1]
                edits = [edit for edit in edits.as_py() or [] if edit]
                for edit in edits:
                    tree.edit(edit["start"] or 0, edit["end"] or 0, edit["text"] or "")
                rows.append((before, tree.tokens[1], tree.chars[1], tree.encoded + len(text or "") * tree.built))
                texts.append("".join(tree.texts) if edits else text)
                segments.append([{"chars": chars, "tokens": tokens} for chars, tokens in tree.segments])
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in columns],
                 pa.array(texts, pa.string()), pa.array(segments, SEGMENTS)],
                ["doc_id", *names, "text", "segments"])

    known = F.col("segments") if "segments" in docs.columns else F.lit(None)
    return docs.select("doc_id", "text", "edits", known.cast(SEGMENTS_TYPE).alias("segments")).mapInArrow(
        run, ", ".join([f"doc_id {kind}", *[f"{n} long" for n in names], "text string", f"segments {SEGMENTS_TYPE}"]))
