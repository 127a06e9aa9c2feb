"""Remove passages that a document shares with an earlier one, line by line.

Documents meet through the shortest passages that are long enough to be deleted
and that more than one of them has. Each pair is aligned with patience diff, or by the longest common run
where no line is unique, and the aligned common blocks are deleted from the
later document. A line always stays in the first document that has it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolytics.llm.storage import written

# Fewest words of a common block that is deleted; shorter ones are headings and the like.
MIN_WORDS = 10


def _anchors(a: Sequence[int], b: Sequence[int], lo_a: int, hi_a: int, lo_b: int, hi_b: int) -> list[tuple[int, int]]:
    """Lines that occur once in each range, as the longest run of (place in a, place in b) rising in both."""
    once_a, once_b = Counter(a[lo_a:hi_a]), Counter(b[lo_b:hi_b])
    place = {a[i]: i for i in range(lo_a, hi_a) if once_a[a[i]] == 1 == once_b.get(a[i], 0)}
    common = [(place[b[j]], j) for j in range(lo_b, hi_b) if b[j] in place]
    tops: list[int] = []  # smallest last place in a of a rising run of each length
    at: list[int] = []
    back: list[int] = []
    for n, (i, _) in enumerate(common):
        k = bisect_left(tops, i)
        back.append(at[k - 1] if k else -1)
        tops[k : k + 1], at[k : k + 1] = [i], [n]
    run, n = [], at[-1] if at else -1
    while n >= 0:
        run.append(common[n])
        n = back[n]
    return run[::-1]


def _longest_run(a: Sequence[int], b: Sequence[int], words: Sequence[int]) -> tuple[int, int, int]:
    """Start in a, start in b and length of the common run of lines with the most words.

    A suffix automaton of `a` reads `b`, so lines that both repeat often cost no more than others.
    """
    follow: list[dict[int, int]] = [{}]
    link, length, end, last = [-1], [0], [0], 0
    for at, line in enumerate(a, 1):
        new, p = len(follow), last
        follow.append({})
        link.append(0)
        length.append(at)
        end.append(at)
        while p >= 0 and line not in follow[p]:
            follow[p][line] = new
            p = link[p]
        if p >= 0:
            q = follow[p][line]
            if length[q] != length[p] + 1:
                old, q = q, len(follow)
                follow.append(dict(follow[old]))
                link.append(link[old])
                length.append(length[p] + 1)
                end.append(end[old])
                while p >= 0 and follow[p].get(line) == old:
                    follow[p][line] = q
                    p = link[p]
                link[old] = q
            link[new] = q
        last = new
    upto = [0, *accumulate(words)]
    most, best, state, size = 0, (0, 0, 0), 0, 0
    for j, line in enumerate(b, 1):
        while state and line not in follow[state]:
            state = link[state]
            size = length[state]
        if line in follow[state]:
            state, size = follow[state][line], size + 1
        if upto[j] - upto[j - size] > most:
            most, best = upto[j] - upto[j - size], (end[state] - size, j - size, size)
    return best


def common_blocks(a: Sequence[int], b: Sequence[int], words: Sequence[int], min_words: int) -> list[tuple[int, int]]:
    """Ranges of lines of `b` that are aligned with equal lines of `a`, in order.

    Where patience diff finds no unique line, the common run with the most
    `words` (of the lines of b) is aligned if it has `min_words` of them.
    """
    matched: set[int] = set()
    todo = [(0, len(a), 0, len(b))]
    while todo:
        lo_a, hi_a, lo_b, hi_b = todo.pop()
        while lo_a < hi_a and lo_b < hi_b and a[lo_a] == b[lo_b]:
            matched.add(lo_b)
            lo_a, lo_b = lo_a + 1, lo_b + 1
        while lo_a < hi_a and lo_b < hi_b and a[hi_a - 1] == b[hi_b - 1]:
            matched.add(hi_b - 1)
            hi_a, hi_b = hi_a - 1, hi_b - 1
        anchors = _anchors(a, b, lo_a, hi_a, lo_b, hi_b)
        for i, j in anchors:
            matched.add(j)
            todo.append((lo_a, i, lo_b, j))
            lo_a, lo_b = i + 1, j + 1
        if anchors:
            todo.append((lo_a, hi_a, lo_b, hi_b))
            continue
        known = set(a[lo_a:hi_a])
        if sum(words[j] for j in range(lo_b, hi_b) if b[j] in known) < min_words:
            continue
        i, j, n = _longest_run(a[lo_a:hi_a], b[lo_b:hi_b], words[lo_b:hi_b])
        i, j = lo_a + i, lo_b + j
        if n and sum(words[j : j + n]) >= min_words:
            matched.update(range(j, j + n))
            todo += [(lo_a, i, lo_b, j), (i + n, hi_a, j + n, hi_b)]
    blocks: list[tuple[int, int]] = []
    for j in sorted(matched):
        if blocks and blocks[-1][1] == j:
            blocks[-1] = (blocks[-1][0], j + 1)
        else:
            blocks.append((j, j + 1))
    return blocks


def _runs(min_words: int):
    """Hashes of the shortest runs of lines with `min_words` words, from and up to each line.

    Every line of a passage of so many words is in one of them that lies in the passage.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lines, words in zip(batch["lines"].to_pylist(), batch["words"].to_pylist(), strict=True):
                upto = [0, *accumulate(words)]
                spans = set()
                for i in range(len(lines)):
                    spans.add((i, bisect_left(upto, upto[i] + min_words)))
                    spans.add((bisect_right(upto, upto[i + 1] - min_words) - 1, i + 1))
                found.append(list({hash(tuple(lines[i:j])) for i, j in spans if 0 <= i < j <= len(lines)}))
            yield pa.record_batch({"doc_id": batch["doc_id"], "runs": pa.array(found, pa.list_(pa.int64()))})

    return run


def _repeats(min_words: int):
    """Lines of the later document of each pair that lie in long enough common blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            columns = [batch[c].to_pylist() for c in ("first_lines", "lines", "words")]
            for a, b, words in zip(*columns, strict=True):
                blocks = [x for x in common_blocks(a, b, words, min_words) if sum(words[x[0] : x[1]]) >= min_words]
                found.append([j for x in blocks for j in range(*x)])
            yield pa.record_batch({"doc_id": batch["doc_id"], "repeated": pa.array(found, pa.list_(pa.int32()))})

    return run


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document without the blocks of lines that it shares with an earlier one (smaller doc_id).

    Each run of lines just long enough to be deleted refers a document to the
    first one that has it, so widespread ones make no more pairs than they have
    occurrences. Blank lines have no words, so documents do not meet through
    them. Reads doc_id and text only. Rows without an id are returned as they
    are; rows that repeat an id lose the lines that any of them would. Null
    stays null, an empty text empty. Returns doc_id, text and the numbers of
    lines before and removed.
    """
    lines = F.split("text", "\n")
    rows = docs.select("doc_id", "text")
    hashed = written(
        rows.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
            "doc_id",
            F.transform(lines, lambda x: F.xxhash64(F.trim(x))).alias("lines"),
            F.transform(lines, lambda x: F.size(F.array_remove(F.split(x, r"\s+"), ""))).alias("words"),
        ),
        "line-hashes",
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    runs = hashed.mapInArrow(_runs(min_words), f"doc_id {id_type}, runs array<bigint>")
    each = runs.select("doc_id", F.explode("runs").alias("run"))
    owners = each.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    pairs = written(each.join(owners, "run").where("doc_id != first").select("doc_id", "first").distinct(), "line-pairs")

    earlier = hashed.select(F.col("doc_id").alias("first"), F.col("lines").alias("first_lines"))
    both = pairs.join(hashed, "doc_id").join(earlier, "first").select("doc_id", "first_lines", "lines", "words")
    repeated = written(
        both.mapInArrow(_repeats(min_words), f"doc_id {id_type}, repeated array<int>")
        .select("doc_id", F.explode("repeated").alias("line"))
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("repeated")),  # no more than the document has lines
        "line-repeats",
    )
    gone = F.map_from_arrays("repeated", "repeated")
    kept = F.filter(lines, lambda _, i: ~F.map_contains_key("gone", i))
    return (
        # what repeats grows with the documents, so it is never broadcast, however few there are
        rows.join(repeated.select("doc_id", gone.alias("gone")).hint("merge"), "doc_id", "left")
        .select(
            "doc_id",
            F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
            F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
            F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"),
        )
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table without passages repeated from earlier documents."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
