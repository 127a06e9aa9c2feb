"""Encode text into the pieces of a SentencePiece vocabulary and decode it again.

The pieces of a word are found with a forward pass over its characters that
keeps the best path to each of them. A task sorts the distinct words it meets,
which lists them in the order of a depth-first walk through their trie: each
word takes over the paths of the beginning it shares with the word before.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "piece_bpe_32k.model"
NO_PIECE = (float("-inf"), -1)
SHORT = (2, 1)
REMEMBERED_WORDS = 400_000
REMEMBERED_PAIRS = 1_000_000
# A word with the spaces before it. No piece goes on past the end of a word.
MARKED_WORD = re.compile(r" *[^ ]+| +")


class PieceVocabulary:
    """Pieces of a model file, with plain spaces for the word marks."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = [i for i in ids if model.is_byte(i)]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)} | {*self.bytes}
        texts = {i: model.id_to_piece(i).replace("▁", " ") for i in ids if i not in special}
        self.pieces = {text: (model.get_score(i), i) for i, text in texts.items()}
        lengths: dict[str, set[int]] = {}
        for text in self.pieces:
            lengths.setdefault(text[-3:], {1, 2}).add(len(text))
        # lengths of the pieces with each ending of three characters, from the longest
        self.lengths = {ending: sorted(found, reverse=True) for ending, found in lengths.items() if len(ending) == 3}
        of_byte = {i: bytes([value]) for value, i in enumerate(self.bytes)}
        self.content = pa.array([of_byte.get(i, texts.get(i, "").encode()) for i in ids], pa.large_binary())
        self.known: dict[str, bytes] = {}
        self.steps: dict[str, list[tuple[float, str, str]] | None] = {}  # of the pieces met so far
        self.allowed: dict[tuple[str, str], bool] = {}

    def merges(self, text: str) -> list[tuple[float, str, str]] | None:
        """The joins that build a piece: each one's score, and the first and last part after it.

        Neighbours are joined in the order of their scores, the left ones first
        among equals. None if that order never builds the piece.
        """
        parts, steps = list(text), []
        while len(parts) > 1:
            score, at = max((self.pieces.get(a + b, NO_PIECE)[0], -i) for i, (a, b) in enumerate(pairwise(parts)))
            if score == NO_PIECE[0]:
                return None
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
            steps.append((score, parts[0], parts[-1]))
        return steps

    def allows(self, before: str, piece: str) -> bool:
        """Whether the merge order leaves the piece standing to the right of the piece before it.

        Both are built side by side. They stay apart unless the parts that
        touch are at some point the best ones to join.
        """
        for text in (before, piece):
            if text not in self.steps:
                self.steps[text] = self.merges(text)
        left, right = self.steps[before], self.steps[piece]
        if left is None or right is None:
            return False
        if not before:
            return True
        pieces, i, j = self.pieces, 0, 0
        last, first = before[-1] if left else before, piece[0] if right else piece
        while True:
            across = pieces.get(last + first, NO_PIECE)[0]
            of_left = left[i][0] if i < len(left) else NO_PIECE[0]
            of_right = right[j][0] if j < len(right) else NO_PIECE[0]
            if across > of_left and across >= of_right:
                return False
            if i == len(left) and j == len(right):
                return True
            if of_left >= of_right:
                last, i = left[i][2], i + 1
            else:
                first, j = right[j][1], j + 1

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each distinct word with the ids of its pieces, in sorted order.

        A path through a word may only go on with a piece that the merge order
        allows after its last one. So one path reaches each character, and it
        is the same for all words that begin alike. A character without a
        piece becomes its UTF-8 bytes.
        """
        pieces, lengths, allowed = self.pieces, self.lengths, self.allowed
        start, before = [0], ""  # where the last piece of the path to each character starts
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del start[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for length in lengths.get(word[end - 3 : end], SHORT):
                    at = end - length
                    piece = word[at:end]
                    if piece in pieces and at >= 0:
                        pair = (word[start[at] : at], piece)
                        if pair not in allowed:
                            allowed[pair] = self.allows(*pair)
                        if allowed[pair]:
                            break
                start.append(at)
            ids, end = [], len(word)
            while end:
                piece = pieces.get(word[start[end] : end])
                ids += [piece[1]] if piece else [self.bytes[b] for b in reversed(word[start[end] : end].encode())]
                end = start[end]
            yield word, ids[::-1]
            before = word

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit bytes; empty texts have none."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        if len(self.allowed) > REMEMBERED_PAIRS:
            self.allowed.clear()
        marked = [MARKED_WORD.findall(" " + text) if text else [] for text in texts]
        new = {w for words in marked for w in words if w not in self.known}
        self.known.update((word, pack(f"<{len(ids)}i", *ids)) for word, ids in self.segment(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in marked]

    def decode(self, lists: pa.ListArray) -> list[str]:
        """The text of each list of ids, without the space that stands before the first word."""
        lists = lists.fill_null([])
        spelt = self.content.take(lists.flatten())
        _, ends, content = spelt.buffers()
        ends = np.frombuffer(ends, np.int64, len(spelt) + 1, 8 * spelt.offset)[np.cumsum([0, *pc.list_value_length(lists).to_pylist()])]
        raw = content.to_pybytes() if content else b""
        return [raw[start:end].decode(errors="replace")[1:] for start, end in pairwise(ends.tolist())]


_vocabularies: dict[str, PieceVocabulary] = {}  # of this Python worker, for all its tasks


def _vocabulary(path: str) -> PieceVocabulary:
    return _vocabularies.get(path) or _vocabularies.setdefault(path, PieceVocabulary(path))


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, text and piece_ids of every row.

    `vocabulary` is the path of a model file that every executor can open.
    Reads doc_id and text only; null and empty texts have no pieces.
    """
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                ids = _vocabulary(vocabulary).encode([text or "" for text in part["text"].to_pylist()])
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32()))
                yield pa.record_batch({"doc_id": part["doc_id"], "text": part["text"], "piece_ids": lists})

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of `encoded` (doc_id, text, piece_ids) with the text that the pieces spell, as `decoded`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                texts = _vocabulary(vocabulary).decode(part["piece_ids"])
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of the documents table, and whether they spell its texts exactly."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decode_pieces(encoded, vocabulary).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), exact.alias("exact"), "piece_ids"
    )
