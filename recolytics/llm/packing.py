"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters to a packing, and there are
at most as many lengths as a sequence has tokens. So one small histogram is
packed in one place, while the pieces themselves stay distributed and look up
where a piece of their length and rank goes.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolytics.operators.common import materialize

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Words whose ids a Python worker remembers; most text repeats a few hundred thousand words.
REMEMBERED_WORDS = 400_000
MARKS = punctuation.replace("'", "")  # a run of these after a word is encoded by itself

# One kind of sequence: how many of them, and (length, number of pieces of that length) in order.
Pattern = tuple[int, tuple[tuple[int, int], ...]]


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit bytes.

    The tokenizer never joins text across white space, so a text's ids are
    those of its words in a row, and every distinct word is encoded once.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that end a word or its punctuation
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(encoding.ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode the letters and the marks of plain words many at a time, as one text that is cut again where they end."""
        plain = {}
        for word in words:
            letters = word.rstrip(MARKS)
            if letters.isalpha():
                plain[word] = letters.lower() if letters.isascii() else letters, word[len(letters) :]
        parts = list({part for pair in plain.values() for part in pair if part and part not in self.parts})
        lines = [parts[i : i + 500] for i in range(0, len(parts), 500)]
        for line, ids in zip(lines, self._ids([" ".join(line) for line in lines]), strict=True):
            ends = (4 * np.flatnonzero(self.ends[np.frombuffer(ids, "<u4")]) + 4).tolist()
            if len(ends) == len(line):
                self.parts.update((part, ids[i:j]) for part, i, j in zip(line, [0, *ends], ends, strict=False))
        self.known.update((w, self.parts[a] + self.parts[b]) for w, (a, b) in plain.items() if a in self.parts and b in self.parts)
        rest = [w for w in words if w not in self.known]
        self.known.update(zip(rest, self._ids(rest), strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.parts = {"": b""}
        for i in range(0, len(texts), 200):
            split = [text.split() for text in texts[i : i + 200]]
            if new := list({w for words in split for w in words if w not in self.known}):
                self._learn(new)
            for text, words in zip(texts[i : i + 200], split, strict=True):
                if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python but not to the tokenizer
                    yield from self._ids([text])
                else:
                    yield b"".join(map(self.known.__getitem__, words))


_encoders: dict[str, WordEncoder] = {}  # of this Python worker, for all its tasks


def _cut(path: str, capacity: int, end: int):
    """Tokenize documents and cut them into pieces; `rank` counts a task's pieces of each length."""
    tail = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(path) or _encoders.setdefault(path, WordEncoder(path))
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist()), strict=True):
                ids += tail
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            names = ("doc_id", "piece", "start", "length", "ids_crc32", "task", "rank")
            columns = dict(zip(names, zip(*rows, strict=True), strict=True)) if rows else {n: [] for n in names}
            types = (batch.schema.field("doc_id").type, pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64())
            yield pa.record_batch({n: pa.array(columns[n], t) for n, t in zip(names, types, strict=True)})

    return run


def reduce_by_dominance(count: dict[int, int], capacity: int) -> list[Pattern]:
    """Fix sequences that some best packing surely has, and take their pieces out of `count`.

    A set of pieces dominates another if the other's pieces fit below its own.
    For a piece of length w and the largest partner k that fits beside it, the
    sequence {w, k} dominates all others that hold w when it is full, or when
    no two pieces fit beside w; if nothing fits, {w} does.
    """
    fixed: list[Pattern] = []
    lengths = sorted(count)
    progress = True
    while progress:
        progress = False
        for w in reversed(lengths.copy()):
            while n := count.get(w, 0):
                room = capacity - w
                at = bisect_left(lengths, room + 1) - 1
                if at >= 0 and lengths[at] == w and n == 1:
                    at -= 1
                k = lengths[at] if at >= 0 else 0
                least = [x for x in lengths[:3] for _ in range(min(3, count[x] - (x == w)))][:2]
                if k and k != room and len(least) == 2 and sum(least) <= room:
                    break
                times = n if not k else n // 2 if k == w else min(n, count[k])
                fixed.append((times, ((w, 2),) if k == w else ((w, 1), (k, 1)) if k else ((w, 1),)))
                for x in (w, k) if k else (w,):
                    count[x] -= times
                    if not count[x]:
                        del count[x]
                        lengths.remove(x)
                progress = True
    return fixed


def best_fit(count: dict[int, int], capacity: int) -> list[Pattern]:
    """Best-fit decreasing: longest pieces first, each into the fullest sequence that still has room.

    Equal sequences are kept as one pattern with a number, so the work depends
    on the number of different lengths, not on the number of pieces.
    """
    rooms: list[int] = []
    by_room: dict[int, list[Pattern]] = {}

    def put(room: int, pattern: Pattern) -> None:
        if room not in by_room:
            insort(rooms, room)
        by_room.setdefault(room, []).append(pattern)

    for w in sorted(count, reverse=True):
        n = count[w]
        while n:
            at = bisect_left(rooms, w)
            room = rooms[at] if at < len(rooms) else capacity
            times, content = by_room[room].pop() if at < len(rooms) else (n, ())
            if at < len(rooms) and not by_room[room]:
                del by_room[room], rooms[at]
            each = min(n, room // w)
            filled = min(times, n // each)
            put(room - each * w, (filled, (*content, (w, each))))
            if content and times > filled:
                put(room, (times - filled, content))
            n -= filled * each
    return [pattern for patterns in by_room.values() for pattern in patterns]


def pack_lengths(count: dict[int, int], capacity: int) -> list[Pattern]:
    """Sequences for so many pieces of each length."""
    left = dict(count)
    fixed = reduce_by_dominance(left, capacity)
    return fixed + best_fit(left, capacity)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT
) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    `tokenizer` is the path of a tokenizer file that every executor can open.
    Reads doc_id and text only; null text counts as empty and leaves just the
    end token. Documents longer than `capacity` are cut into full pieces and a
    rest. Repeated rows are packed as often as they occur. Returns doc_id,
    piece, start, length, ids_crc32, sequence_id and offset; an empty table
    gives no rows.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, rank bigint"
    pieces = materialize(rows.mapInArrow(_cut(tokenizer, capacity, end), schema), "pieces")

    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    count = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places, ranks, sequence = [], dict.fromkeys(count, 0), 0
    for times, content in pack_lengths(count, capacity):
        offset = 0
        for length, each in content:
            first = ranks[length]
            ranks[length] += times * each
            places.append((length, first, ranks[length], each, sequence, offset))
            offset += length * each
        sequence += times
    placed = docs.sparkSession.createDataFrame(
        places, "length bigint, first bigint, past bigint, each bigint, sequence bigint, base bigint"
    )

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shift = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))
    ranked = pieces.join(shift, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("shift"))
    nth = F.col("rank") - F.col("first")
    return (
        ranked.join(F.broadcast(placed), "length")  # grows with the number of lengths, not of pieces
        .where("rank >= first AND rank < past")
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("sequence") + F.floor(nth / F.col("each"))).cast("bigint").alias("sequence_id"),
            (F.col("base") + (nth % F.col("each")) * F.col("length")).cast("bigint").alias("offset"),
        )
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed with the tokenizer in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
