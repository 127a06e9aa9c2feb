"""Score documents with a backoff language model, run as a weighted automaton.

The root state reads any word at its smoothed frequency. A word that starts
frequent pairs is a state of its own, with an arc for each of them; what it has
no arc for fails over to the root at the state's backoff weight. One pass over
a text from left to right carries the state and adds up the log-probabilities.

Only frequent words and pairs are in the automaton. The counts of all pairs are
in a written table, and what the automaton lacks is priced by joins with it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolytics.llm.storage import written

# Words and pairs that make up at least this share of the training tokens are in the automaton. There can
# be no more than 1 / SHARE of either, however large the corpus; rarer ones are looked up with a join.
SHARE = 1e-6
DISCOUNT = 0.5
# Distinct words, or pairs, that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 400_000
PAIRS_AT_ONCE = 3_000_000
# Rare pairs are looked up in so many rounds, so that the shuffled rows of only one are on disk at a time.
LOOKUPS = 4

END = b""  # ends every text; no word is empty
HELD_OUT_FOLD, FOLDS = 1, 5


def tokens(text: str) -> list[bytes]:
    """Words without ASCII white space, A-Z lower-cased, then the end of the text."""
    return [*text.encode().lower().split(), END]


def rare_code(word: bytes) -> int:
    """Negative number for a word outside the automaton, from 63 bits of its hash; states have positive ones."""
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True) | -(1 << 63)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        out = {"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())}
        return pa.record_batch(out)

    for batch in batches:
        for text in batch["text"].to_pylist():
            counts.update(tokens(text))
            if len(counts) > COUNTED_AT_ONCE:
                yield flush()
                counts.clear()
    yield flush()


def _count_pairs(states: dict[bytes, int]):
    """Counts of neighbouring words, each as its state or, without one, as its rare code."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def flush() -> pa.RecordBatch:
            first, second = np.concatenate([np.empty((2, 0), np.int64), *waiting], axis=1)
            order = np.lexsort((second, first))
            first, second = first[order], second[order]
            new = np.ones(len(order), bool)
            new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
            n = np.diff(np.append(np.flatnonzero(new), len(order)))
            return pa.record_batch({"first": pa.array(first[new]), "second": pa.array(second[new]), "n": pa.array(n, pa.int64())})

        for batch in batches:
            for text in batch["text"].to_pylist():
                found = np.array([states.get(w) or rare_code(w) for w in (END, *tokens(text))], np.int64)
                waiting.append(np.stack([found[:-1], found[1:]]))
                size += len(found) - 1
                if size > PAIRS_AT_ONCE:
                    yield flush()
                    waiting, size = [], 0
        yield flush()

    return run


@dataclass
class Automaton:
    """Arcs of the root as word -> (log10 p, next state); of other states as word -> log10 p."""

    root: dict[bytes, tuple[float, int]]
    arcs: list[dict[bytes, float]]
    failure: list[float]

    def read(self, words: list[bytes]) -> tuple[float, float, list[int], list[int], list[int]]:
        """Log-probability of the words, that of the root alone, and what is left to look up.

        That is the codes of the words without a state, whose frequency and
        backoff weight are still to be added, and the first and second codes of
        the pairs without an arc, which were priced as if never seen.
        """
        root, arcs, failure = self.root, self.arcs, self.failure
        state = root[END][1] if END in root else 0
        before = state or rare_code(END)
        score = base = 0.0
        rare, first, second = [], [], []
        for word in words:
            arc = root.get(word)
            if arc is None:
                score += failure[state]
                state, code = 0, rare_code(word)
                rare.append(code)
                first.append(before)
                second.append(code)
                before = code
                continue
            price = arcs[state].get(word)
            if price is None:
                score += failure[state] + arc[0]
                first.append(before)
                second.append(arc[1])
            else:
                score += price
            base += arc[0]
            before = state = arc[1]
        return score, base, rare, first, second


def smoothed(n: float, total: int, distinct: int) -> float:
    """log10 of a word's share, with half a count for every word and for the unseen ones together."""
    return math.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))


def build_automaton(
    words: dict[bytes, int],
    pairs: dict[tuple[bytes, bytes], int],
    total: int,
    distinct: int,
    backoff: dict[bytes, float] | None = None,
) -> Automaton:
    """States, in the order of `words`, from absolutely discounted pair counts.

    Each state's probabilities sum to one with its backoff weight. The weights
    come from `pairs`, unless they are given because those are not all pairs.
    """
    own: dict[bytes, dict[bytes, float]] = {}
    for (first, second), n in pairs.items():
        own.setdefault(first, {})[second] = (n - DISCOUNT) / words[first]
    if backoff is None:
        backoff = {
            first: math.log10(
                max(1 - sum(arcs.values()), 1e-12) / max(1 - sum(10 ** smoothed(words[w], total, distinct) for w in arcs), 1e-12)
            )
            for first, arcs in own.items()
        }
    none: dict[bytes, float] = {}
    arcs = [none, *({w: math.log10(p) for w, p in own[first].items()} if first in own else none for first in words)]
    failure = [0.0, *(backoff.get(w, 0.0) for w in words)]
    return Automaton({w: (smoothed(n, total, distinct), i) for i, (w, n) in enumerate(words.items(), 1)}, arcs, failure)


def _read_texts(automaton: Automaton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                found = [(len(words := tokens(text)), *automaton.read(words)) for text in part["text"].to_pylist()]
                sizes, scores, bases, rare, first, second = zip(*found, strict=True)
                yield pa.record_batch({
                    "doc_id": part["doc_id"],
                    "n_tokens": pa.array(sizes, pa.int64()),
                    "score": pa.array(scores, pa.float64()),
                    "base_score": pa.array(bases, pa.float64()),
                    "rare": pa.array(rare, pa.list_(pa.int64())),
                    "first": pa.array(first, pa.list_(pa.int64())),
                    "second": pa.array(second, pa.list_(pa.int64())),
                })

    return run


def _with_chance(pairs: DataFrame, common: DataFrame, total: int, distinct: int) -> DataFrame:
    """Pairs with the smoothed share of their second word, `chance`."""
    # a rare word ends few pairs, so none of its windows is large; the frequent ones are broadcast
    rare = pairs.where("second < 0").withColumn("uses", F.sum("n").over(Window.partitionBy("second")))
    known = pairs.where("second > 0").join(F.broadcast(common), "second").select(*rare.columns)
    chance = (F.col("uses") + 0.5) / F.lit(total + 0.5 * (distinct + 1))
    return known.union(rare).withColumn("chance", chance).drop("uses")


def _backoff_weights(priced: DataFrame) -> DataFrame:
    """Training count and log10 backoff weight of every word, as `first`."""
    left = F.lit(DISCOUNT) * F.col("followers") / F.col("uses")
    return (
        priced.groupBy("first")
        .agg(F.sum("n").alias("uses"), F.count("n").alias("followers"), F.sum("chance").alias("taken"))
        .select("first", "uses", F.log10(left / F.greatest(1 - F.col("taken"), F.lit(1e-12))).alias("backoff"))
    )


def _gains(priced: DataFrame, weights: DataFrame) -> DataFrame:
    """What the log-probability of each pair is above that of an unseen pair of the same words."""
    known = priced.where("first > 0").join(F.broadcast(weights.where("first > 0")), "first")
    rare = priced.where("first < 0").join(weights.where("first < 0"), "first")
    gain = F.log10((F.col("n") - DISCOUNT) / F.col("uses")) - F.col("backoff") - F.log10("chance")
    return known.union(rare).select("first", "second", gain.alias("gain"))


def score_documents(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """Log10 probability of every document under a model learned from four of five folds of them.

    Reads doc_id and text only. Null text counts as empty, which is the end
    token alone. Repeated rows are learned from, and scored, as often as they
    occur. `share` only decides what is in the automaton, not the scores.
    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (words on their own) and score.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % F.lit(FOLDS)
    held_out = F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    training = rows.where(~held_out).select("text")

    counted = training.mapInArrow(_count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = written(counted, "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("word")).first()
    least = max(1, math.ceil(share * total))
    words = {bytes(r["word"]): r["n"] for r in counts.where(F.col("n") >= least).collect()}
    names = [END, *words]  # by state; the root has no word
    states = {w: i for i, w in enumerate(words, 1)}
    common = docs.sparkSession.createDataFrame(
        pa.table({"second": pa.array(states.values(), pa.int64()), "uses": pa.array(words.values(), pa.int64())})
    )

    found = training.mapInArrow(_count_pairs(states), "first bigint, second bigint, n bigint")
    pairs = written(found.groupBy("first", "second").agg(F.sum("n").alias("n")), "pair-counts")
    weights = written(_backoff_weights(_with_chance(pairs, common, total, distinct)), "backoff-weights")
    frequent = {(names[r["first"]], names[r["second"]]): r["n"] for r in pairs.where(F.col("n") >= least).collect()}
    backoff = {names[r["first"]]: r["backoff"] for r in weights.where("first > 0").collect()}
    automaton = build_automaton(words, frequent, total, distinct, backoff)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    read = written(
        rows.mapInArrow(
            _read_texts(automaton),
            f"doc_id {id_type}, n_tokens bigint, score double, base_score double,"
            " rare array<bigint>, first array<bigint>, second array<bigint>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "scored-texts",
    )
    # the words outside the automaton are rare in training, so none of them is a hot key
    price = F.log10((F.coalesce("uses", F.lit(0)) + 0.5) / F.lit(total + 0.5 * (distinct + 1)))
    rare = (
        read.select("row", F.explode("rare").alias("first"))
        .join(weights.where("first < 0"), "first", "left")
        .groupBy("row")
        .agg(
            F.sum(price).alias("more"),
            F.sum(F.coalesce("backoff", F.lit(0.0))).alias("backoff"),
            F.count(F.when(F.col("uses").isNull(), 1)).alias("unseen"),
        )
    )
    asked = read.select("row", F.explode(F.arrays_zip("first", "second")).alias("pair")).select("row", "pair.*")
    gained = []
    for i in range(LOOKUPS):
        turn = F.pmod(F.xxhash64("second"), F.lit(LOOKUPS)) == i
        gains = _gains(_with_chance(pairs.where(turn), common, total, distinct).where(F.col("n") < least), weights)
        sums = asked.where(turn).join(gains, ["first", "second"]).groupBy("row").agg(F.sum("gain").alias("gain"))
        gained.append(written(sums, "pair-gains"))
    gain = reduce(DataFrame.union, gained).groupBy("row").agg(F.sum("gain").alias("gain"))
    or_none = lambda name: F.coalesce(name, F.lit(0.0))
    return read.drop("first", "second").join(rare, "row", "left").join(gain, "row", "left").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("unseen", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + or_none("more")).alias("base_score"),
        (F.col("score") + or_none("more") + or_none("backoff") + or_none("gain")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the documents table."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
