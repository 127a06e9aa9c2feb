"""Align the tokens that two tokenizers cut the same texts into.

Both token sequences spell the same bytes. Each token start is looked up among
the tokens of the other side, in both directions; together that gives all pairs
of overlapping tokens. Those that also end together are links, and cut a text
into the smallest groups of tokens that spell the same bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolytics.llm.pieces import VOCABULARY_FILE, PieceVocabulary
from recolytics.llm.storage import written

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
# Neither tokenizer joins text across the end of a word that a space follows.
SPACED_WORDS = re.compile(r"\s*\S+(?:[^\S ]\s*\S+|\s+\Z)*|\s+")
REMEMBERED_WORDS = 300_000
JOINED_WORDS = 500  # new words that are encoded as one text
# Characters whose tokens are aligned at once.
BATCH_CHARACTERS = 300_000
SIDE = 1 << 32  # a pair of ids is one number: the first id times this, plus the second


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


@dataclass(frozen=True)
class Side:
    """Encodes words that start with a space, and knows the bytes of every token."""

    encode: Callable[[list[str]], list[list[int]]]
    content: list[bytes]


def byte_level_side(path: str) -> Side:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    alphabet = _byte_alphabet()
    content = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        content[i] = bytes(alphabet.get(c, 0) for c in token)
    return Side(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], content)


def piece_side(path: str) -> Side:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    # the model puts the first space before a text itself
    return Side(lambda words: model.encode([w[1:] for w in words], num_threads=1), PieceVocabulary(path).content.to_pylist())


class TokenizerPair:
    """Token ids of both sides for texts with a space before them; remembers the words it has met."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        self.sides = byte_level_side(byte_level), piece_side(pieces)
        self.sizes = [np.array([len(c) for c in side.content]) for side in self.sides]
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.exact = np.empty(0, bool)  # by word number: whether both sides spell it
        self.ids = [np.empty(0, np.int32)] * 2  # of all known words in a row
        self.lengths = [np.empty(0, np.int64)] * 2  # ids of each word

    def _spell(self, side: int, lines: list[list[str]]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of each line of words and their number by word; None if they do not spell just these words."""
        content = self.sides[side].content
        for line, ids in zip(lines, self.sides[side].encode(["".join(line) for line in lines]), strict=True):
            found, ends = np.array(ids, np.int32), np.cumsum([len(w.encode()) for w in line])
            upto = self.sizes[side][found].cumsum()
            last = np.searchsorted(upto, ends)
            exact = "".join(line).encode() == b"".join(map(content.__getitem__, ids)) and (upto[last] == ends).all()
            yield (found, np.diff(last, prepend=-1)) if exact else None

    def _learn(self, words: list[str]) -> None:
        """Encode many words as one text and cut its ids where words end; words for which that fails are tried alone."""
        lines = [[w] for w in words if w[-1].isspace()]
        joined = [w for w in words if not w[-1].isspace()]
        lines += [joined[i : i + JOINED_WORDS] for i in range(0, len(joined), JOINED_WORDS)]
        exact, ids, lengths = [self.exact], [[x] for x in self.ids], [[x] for x in self.lengths]
        while lines:
            found = zip(lines, *([*self._spell(side, lines)] for side in (0, 1)), strict=True)
            lines = []
            for line, *sides in found:
                if None in sides and len(line) > 1:
                    lines += [[w] for w in line]
                    continue
                self.number.update(zip(line, range(len(self.number), len(self.number) + len(line)), strict=True))
                exact.append(np.full(len(line), None not in sides))
                for side, spelt in enumerate(sides):
                    ids[side].append(spelt[0] if spelt else np.empty(0, np.int32))
                    lengths[side].append(spelt[1] if spelt else np.zeros(1, np.int64))
        self.exact = np.concatenate(exact)
        self.ids, self.lengths = ([np.concatenate(x) for x in y] for y in (ids, lengths))

    def encode(self, texts: list[str | None]) -> list[pd.DataFrame]:
        """The tokens of each side: number of their text, id, place and byte range; offsets run on from text to text.

        A text that one side does not spell exactly has none.
        """
        # the first four are white space to Python's patterns but not to the tokenizers'
        split = [
            [] if not t else [" " + t] if any(c in t for c in "\x1c\x1d\x1e\x1f") else SPACED_WORDS.findall(" " + t)
            for t in texts
        ]
        if len(self.number) > REMEMBERED_WORDS:
            self._forget()
        if new := list({w for words in split for w in words if w not in self.number}):
            self._learn(new)
        text = np.repeat(np.arange(len(texts)), [len(words) for words in split])
        word = np.fromiter((self.number[w] for words in split for w in words), np.int64, len(text))
        spelt = np.bincount(text[~self.exact[word]], minlength=len(texts)) == 0
        text, word = text[spelt[text]], word[spelt[text]]
        return [self._tokens(side, text, word) for side in (0, 1)]

    def _tokens(self, side: int, text: np.ndarray, word: np.ndarray) -> pd.DataFrame:
        lengths = self.lengths[side]
        first, n = (lengths.cumsum() - lengths)[word], lengths[word]
        at = np.arange(n.sum())
        token = self.ids[side][at + np.repeat(first - n.cumsum() + n, n)]
        size = self.sizes[side][token]
        end = size.cumsum()
        return pd.DataFrame({"text": np.repeat(text, n), "start": end - size, "end": end, "id": token, "at": at})


def align(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Places (at_a, at_b) of all overlapping tokens, and whether they end together (linked)."""
    pairs = [
        pd.merge_asof(a, b, on="start", by="text", suffixes=("_a", "_b")),
        pd.merge_asof(b, a, on="start", by="text", suffixes=("_b", "_a"), allow_exact_matches=False).dropna(subset="at_a"),
    ]
    # both sides spell all bytes of a text, so the last token that starts before a place covers it
    columns = ["at_a", "at_b", "end_a", "end_b"]
    both = pd.concat([p[columns] for p in pairs]).astype(np.int64)
    both["linked"] = both["end_a"] == both["end_b"]
    return both[["at_a", "at_b", "linked"]]


def _group_texts(a: pd.DataFrame, b: pd.DataFrame, cuts_a: np.ndarray, cuts_b: np.ndarray, names: np.ndarray) -> list[str]:
    """`a1,a2|b1` for each group, joined by `;` for each text that has tokens."""
    n = len(a) + len(b)
    token, mark = np.empty(n, np.int64), np.zeros(n, np.int64)
    group_a, group_b = (np.searchsorted(cuts, np.arange(len(x))) for cuts, x in ((cuts_a, a), (cuts_b, b)))
    before_b = np.concatenate([[0], cuts_b + 1])[group_a]  # tokens of b in earlier groups
    place_a, place_b = np.arange(len(a)) + before_b, np.arange(len(b)) + cuts_a[group_b] + 1
    token[place_a], token[place_b] = a["id"], b["id"]
    mark[place_a[cuts_a]], mark[place_b[cuts_b]] = 1, 2
    pieces = names[mark, token]
    ends = np.flatnonzero(np.diff(b["text"], append=-1))
    bounds = [0, *(place_b[ends] + 1).tolist()]
    return ["".join(pieces[i:j])[:-1] for i, j in zip(bounds, bounds[1:], strict=False)]


_pairs: dict[tuple[str, str], TokenizerPair] = {}  # of this Python worker, for all its tasks


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of the batch with about BATCH_CHARACTERS each."""
    start = size = 0
    for i, text in enumerate(batch["text"]):
        size += len(text.as_py() or "")
        if size >= BATCH_CHARACTERS or i + 1 == batch.num_rows:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0


def _align_texts(byte_level: str, pieces: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = byte_level, pieces
        pair = _pairs.get(key) or _pairs.setdefault(key, TokenizerPair(*key))
        numbers = [str(i) for i in range(max(map(len, pair.sizes)))]
        names = np.array([[n + mark for n in numbers] for mark in ",|;"], object)
        for batch in (part for whole in batches for part in _slices(whole)):
            a, b = pair.encode(batch["text"].to_pylist())
            links = align(a, b).query("linked").sort_values("at_a")
            at_a, at_b = links["at_a"].to_numpy(), links["at_b"].to_numpy()
            text = a["text"].to_numpy()[at_a]
            rows = batch.num_rows
            groups = np.bincount(text, minlength=rows)
            digests = np.full(rows, "", object)
            digests[groups > 0] = [sha256(t.encode()).hexdigest() for t in _group_texts(a, b, at_a, at_b, names)]
            codes = a["id"].to_numpy(np.int64)[at_a] * SIDE + b["id"].to_numpy()[at_b]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_a": pa.array(np.bincount(a["text"], minlength=rows), pa.int64()),
                "n_b": pa.array(np.bincount(b["text"], minlength=rows), pa.int64()),
                "n_groups": pa.array(groups, pa.int64()),
                "groups_sha256": pa.array(digests, pa.string()),
                "links": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], groups.cumsum()]), pa.int32()), pa.array(codes)),
            })

    return run


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, n = np.unique(batch["links"].flatten().to_numpy(), return_counts=True)
        yield pa.record_batch({"link": pa.array(codes, pa.int64()), "n": pa.array(n, pa.int64())})


def _sum_links(codes: np.ndarray, counts: np.ndarray, best: np.ndarray):
    """Add up the corpus-wide counts of each text's links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch["links"]
            at = np.searchsorted(codes, links.flatten().to_numpy())
            ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            sums = {"n_best": best[at], "count_sum": counts[at]}
            kept = {name: batch[name] for name in batch.schema.names if name != "links"}
            yield pa.record_batch(kept | {
                name: pa.array(np.diff(np.concatenate([[0], x.cumsum()])[ends]), pa.int64()) for name, x in sums.items()
            })

    return run


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer (a) and a piece model (b) fit together in every text.

    Both paths must be readable on every executor. Reads doc_id and text only;
    texts that are null, empty, or not spelt exactly by both sides have no
    tokens. Repeated rows count as often as they occur. Returns doc_id, n_a,
    n_b, n_groups, n_links, n_best (links that are the most frequent of their
    token b in all texts), count_sum (the links' frequencies in all texts, added
    up) and groups_sha256, the hash of the groups' ids.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string"
    rows = docs.select("doc_id", "text")
    aligned = written(rows.mapInArrow(_align_texts(byte_level, pieces), f"{schema}, links array<bigint>"), "aligned-tokens")
    counted = aligned.select("links").mapInArrow(_count_links, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n"))
    # Of two linked tokens one ends with the other's bytes. A token has fewer ends than bytes, so the vocabularies bound
    # the number of different links, however many texts there are.
    table = counted.orderBy("link").toPandas()
    codes, counts = table["link"].to_numpy(np.int64), table["n"].to_numpy(np.int64)
    best = counts == table.groupby(table["link"] % SIDE)["n"].transform("max").to_numpy()
    summed = aligned.mapInArrow(_sum_links(codes, counts, best), f"{schema}, n_best bigint, count_sum bigint")
    return summed.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned tokens of the documents table, with the tokenizers in TOKENIZER_DIR."""
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER_FILE, VOCABULARY_FILE))
    return align_tokenizers(spark.read.parquet(f"{folder}/documents.parquet"), *paths)
