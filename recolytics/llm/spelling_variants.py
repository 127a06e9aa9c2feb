"""Group spelling variants: words that differ in one letter from a word that is much more frequent.

From each letter of a word on, a gram of variable length is cut, which goes on
while many words contain it. An index lists the words by gram, place and word
length. One edit affects only the grams over its place, so of two grams apart
it leaves at least one as it was: each word merges the lists of its two rarest
grams that lie apart, and what these hold is compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recolytics.llm.storage import written

# Words have more letters than a gram, so that each has two grams apart.
SHORTEST_GRAM, LONGEST_GRAM, MIN_LETTERS = 2, 4, 5
MIN_OCCURRENCES = 3
FORM_TIMES = 2  # a word's form occurs at least so many times as often as the word
# A gram is frequent if it is at this share of all places or more. There can be only 1 / SHARE of each length.
SHARE = 1e-5
COUNTED_AT_ONCE = 500_000
# Latin-1 letters as they are, with A-Z in lower case; all else separates words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def _counted(counts: Counter, name: str) -> pa.RecordBatch:
    return pa.record_batch({name: pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        return _counted(Counter({w.decode("latin-1"): n for w, n in counts.items() if len(w) >= MIN_LETTERS}), "word")

    for batch in batches:
        for text in batch["text"].to_pylist():
            counts.update(text.encode("latin-1", "replace").translate(LETTERS).split())
            if len(counts) > COUNTED_AT_ONCE:
                yield flush()
                counts.clear()
    yield flush()


def count_words(docs: DataFrame) -> DataFrame:
    """Words of Latin letters, A-Z in lower case, that are long and frequent enough, and how often (n) they occur."""
    texts = docs.where("text IS NOT NULL").select("text")
    counted = texts.mapInArrow(_count_words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= MIN_OCCURRENCES)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [w + "$" for w in batch["word"].to_pylist()]
        sizes = range(SHORTEST_GRAM, LONGEST_GRAM + 1)
        yield _counted(Counter(w[i : i + k] for w in words for k in sizes for i in range(len(w) - k + 1)), "gram")


def cut_grams(word: str, frequent: dict[str, int]) -> list[str]:
    """The gram from each letter on: it ends where it is no longer frequent, at the word's end, or at full length."""
    marked, grams = word + "$", []
    for start in range(len(word)):
        end = start + SHORTEST_GRAM
        while end - start < LONGEST_GRAM and end < len(marked) and marked[start:end] in frequent:
            end += 1
        grams.append(marked[start:end])
    return grams


def rarest_apart(grams: list[str], frequent: dict[str, int]) -> tuple[int, int]:
    """Places of the two grams that do not overlap and that the fewest words have."""
    best, pair = float("inf"), (0, len(grams) - 1)
    rarest = [(float("inf"), 0)] * (len(grams) + LONGEST_GRAM + 1)  # by end: the rarest gram that ends there or before
    for start, gram in enumerate(grams):
        if start:
            rarest[start] = min(rarest[start], rarest[start - 1])
        n = frequent.get(gram, 0)
        if rarest[start][0] + n < best:
            best, pair = rarest[start][0] + n, (rarest[start][1], start)
        end = start + len(gram)
        rarest[end] = min(rarest[end], (n, start))
    return pair


def _key(gram: str, place: int, length: int) -> int:
    """One number for a list of the index. Very long words may share one, which only adds comparisons."""
    return int.from_bytes(gram.encode("latin-1"), "big") | (place & 0x7FFF) << 32 | (length & 0xFFFF) << 47


def _index(frequent: dict[str, int], search: bool):
    """Lists that every word is in or, for a search, those that hold all words as long or one letter longer.

    A searched row has the beginning of the word up to the end of its first gram, if it is there for the second.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at, first, letters = [], [], [], []
            for row, word in enumerate(batch["word"].to_pylist()):
                grams, size = cut_grams(word, frequent), len(word)
                letters.append(sum({1 << ord(c) % 63 for c in word}))
                if search:
                    a, b = rarest_apart(grams, frequent)
                    # an edit behind the first gram leaves it in place, one before the second may move that
                    keys += [_key(grams[a], a, size), _key(grams[a], a, size + 1)]
                    keys += [_key(grams[b], b, size), _key(grams[b], b + 1, size + 1)]
                    first += [None, None, (a, grams[a]), (a, grams[a])]
                else:
                    keys += [_key(gram, place, size) for place, gram in enumerate(grams)]
                at += [row] * (len(keys) - len(at))
            rows = pa.table({"word": batch["word"], "n": batch["n"], "letters": pa.array(letters, pa.int64())})
            rows = rows.take(pa.array(at, pa.int64())).append_column("key", pa.array(keys, pa.int64()))
            if search:
                rows = rows.append_column("place", pa.array([f and f[0] + 1 for f in first], pa.int32()))
                rows = rows.append_column("gram", pa.array([f and f[1] for f in first], pa.string()))
            yield from rows.to_batches()

    return run


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, n, near, near_n) of words that differ by one inserted, deleted or replaced letter, both ways round."""
    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    counted = words.select("word").mapInArrow(_count_grams, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    frequent = {r["gram"]: r["n"] for r in counted.where(F.col("n") >= max(2, SHARE * places)).collect()}
    columns = "word string, n bigint, letters bigint, key bigint"
    a = words.mapInArrow(_index(frequent, search=True), f"{columns}, place int, gram string").alias("a")
    b = words.mapInArrow(_index(frequent, search=False), columns).alias("b")
    similar = F.expr(
        "a.key = b.key AND bit_count(a.letters ^ b.letters) <= 2 AND (length(a.word) < length(b.word) OR a.word < b.word)"
        " AND levenshtein(a.word, b.word, 1) = 1"
        # a pair that the first grams have brought together is not taken again
        " AND (a.gram IS NULL OR substring(b.word, a.place, length(a.gram)) != a.gram)"
    )
    pairs = written(a.join(b.hint("merge"), similar).selectExpr("a.word", "a.n", "b.word AS near", "b.n AS near_n"), "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form (root) that every word of (word, form) leads to; each round doubles the steps taken."""
    roots = written(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(onward, "root", "left")
        roots = written(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").alias("moved")), "word-roots")
        if roots.where("moved IS NOT NULL").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of at least MIN_LETTERS letters and MIN_OCCURRENCES occurrences, with the word it is a variant of.

    A word's form is the most frequent of the words one letter away (of equally
    frequent ones the first in code-point order), if it occurs FORM_TIMES as
    often; root is where following the forms ends, the word itself if it has
    none. Reads text only; null counts as empty, repeated rows count each time.
    Returns word, form, root, n, n_near (words one letter away) and form_n.
    """
    words = written(count_words(docs), "frequent-words")
    best = F.min(F.struct(-F.col("near_n"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    known = words.join(near, "word", "left")
    has_form = -F.col("best.col1") >= FORM_TIMES * F.col("n")
    known = written(
        known.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.col1")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = follow_forms(known.where("form IS NOT NULL").select("word", "form"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
