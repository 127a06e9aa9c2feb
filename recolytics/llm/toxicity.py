"""Score the toxicity of texts by how well two zstandard dictionaries compress their words.

One dictionary is trained on ordinary text, the other on what recurs in toxic
text only, followed by the same ordinary content. So both compress an ordinary
window to the same length, and only a toxic one gets shorter with the second.
How toxic a pair of lengths is, and how much of it makes a document toxic, is
calibrated on labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolytics.llm.language_id import fold

# Labelled documents of each class that the dictionaries and thresholds are fitted on, and their characters in all.
TRAINING_DOCUMENTS = 4000
TRAINING_CHARACTERS = 40_000_000
ORDINARY_BYTES, TOXIC_BYTES = 64 << 10, 4 << 10
# A word belongs in the toxic dictionary if so many toxic documents have it, and their share is so many times that of others.
RECURRING, DISTINCT_TIMES = 3, 10
TOXIC_FROM = 0.7
HELD_OUT_FOLD, FOLDS = 1, 3

WINDOW_CHARACTERS = 64  # longer words are cut into windows of this size
LENGTHS = 128  # compressed windows are shorter than this
REMEMBERED_WINDOWS = 400_000
WINDOWS = re.compile(rf"\S{{1,{WINDOW_CHARACTERS}}}")
LETTERS = re.compile(r"[^\W\d_]+")
TABLES_END = bytes([1, 0, 0, 0, 4, 0, 0, 0, 8, 0, 0, 0])  # a trained dictionary's content starts after these offsets


def _train(samples: list[bytes], size: int) -> tuple[bytes, bytes]:
    """Entropy tables and content of a dictionary; few samples give no tables and stay as they are."""
    try:
        trained = zstandard.train_dictionary(size, samples, k=16, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"", b"".join(samples)[-size:]
    start = trained.index(TABLES_END) + len(TABLES_END)
    return trained[:start], trained[start:]


class Compressor:
    """Compressed lengths of windows with one dictionary."""

    def __init__(self, tables: bytes, content: bytes) -> None:
        settings = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, strategy=zstandard.STRATEGY_LAZY2, window_log=18, chain_log=18,
            hash_log=17, search_log=6, min_match=4, target_length=32, write_content_size=False, write_dict_id=False,
        )
        kind = zstandard.DICT_TYPE_FULLDICT if tables else zstandard.DICT_TYPE_RAWCONTENT
        # too short a dictionary is not used; spaces match no window
        dictionary = zstandard.ZstdCompressionDict(tables + content.rjust(64), dict_type=kind)
        dictionary.precompute_compress(compression_params=settings)
        self.compress = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress
        # known text after the window: the last bytes of a frame are never matched, and short frames not compressed
        self.rest = content.rjust(64)[-32:]

    def length(self, window: bytes) -> int:
        return min(len(self.compress(window + self.rest)), LENGTHS - 1)


class ToxicityModel:
    """Dictionaries and thresholds, fitted on (text, is toxic) pairs of both classes."""

    def __init__(self, labelled: list[tuple[str, bool]]) -> None:
        sizes = Counter(toxic for _, toxic in labelled)
        seen = {False: Counter(), True: Counter()}
        for text, toxic in labelled:
            seen[toxic].update(set(LETTERS.findall(text.lower())))
        ratio = DISTINCT_TIMES * sizes[True] / sizes[False]
        own = {w for w, n in seen[True].items() if n >= RECURRING and n >= ratio * seen[False][w]}
        toxic = [[w for w in LETTERS.findall(text.lower()) if w in own] for text, is_toxic in labelled if is_toxic]
        ordinary = [w for text, is_toxic in labelled if not is_toxic for w in text.lower().split()]
        lines = [f" {' '.join(ordinary[i : i + 4])} ".encode() for i in range(0, len(ordinary), 4)]
        self.tables, self.ordinary = _train(lines[:: len(lines) // 200_000 + 1], ORDINARY_BYTES)
        self.toxic = _train([f" {' '.join(words)} ".encode() for words in toxic if words], TOXIC_BYTES)[1]
        self._open()

        counts = np.zeros((2, LENGTHS * LENGTHS))
        for text, is_toxic in labelled:
            for window, n in Counter(WINDOWS.findall(text.lower())).items():
                counts[int(is_toxic), self._lengths(window)] += n
        total = counts.sum(axis=1) + 1
        # the same prior weight for both classes; pairs of lengths that hardly occur say nothing
        shares = (counts + 0.5 * total[:, None] / total[1]) / total[:, None]
        self.weights = np.where(counts.sum(axis=0) < 5, 0, np.log(shares[1] / shares[0])).clip(0).round(3)
        x = np.array([self._features(text) for text, _ in labelled])
        self.shift, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-9
        self.slope = self._regress(self._design(x), np.array([is_toxic for _, is_toxic in labelled], float))

    def _open(self) -> None:
        self.compressors = Compressor(self.tables, self.ordinary), Compressor(self.tables, self.toxic + self.ordinary)
        self.known: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("compressors", "known")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._open()

    def _lengths(self, window: str) -> int:
        data = f" {window} ".encode()
        ordinary, toxic = (c.length(data) for c in self.compressors)
        return ordinary * LENGTHS + toxic

    def _features(self, text: str) -> tuple[float, float, float, float]:
        """The most toxic window, the three most toxic, and all clearly toxic ones by the text's length and as such."""
        windows, known = WINDOWS.findall(text.lower()), self.known
        if len(known) > REMEMBERED_WINDOWS:
            known.clear()
        for new in {w for w in windows if w not in known}:
            known[new] = float(self.weights[self._lengths(new)])
        found = sorted(filter(None, map(known.__getitem__, windows)), reverse=True)
        clear = sum(w for w in found if w > 1.5)
        return (found or [0.0])[0], sum(found[:3]), clear / max(1, len(windows)) ** 0.5, float(np.log1p(clear))

    def _design(self, x: np.ndarray) -> np.ndarray:
        return np.c_[(x - self.shift) / self.scale, np.ones(len(x))]

    @staticmethod
    def _regress(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 30) -> np.ndarray:
        """Logistic regression by Newton's method."""
        slope = np.zeros(x.shape[1])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-x @ slope))
            curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(slope))
            slope += np.linalg.solve(curve, x.T @ (y - p) - penalty * slope)
        return slope

    def score(self, texts: list[str]) -> np.ndarray:
        """Chance of each text to be toxic."""
        x = np.array([self._features(text) for text in texts]).reshape(-1, 4)
        return 1 / (1 + np.exp(-self._design(x) @ self.slope))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from a bounded sample of labelled documents; None unless there are toxic and other ones.

    Equal texts count once. Of each class, those with the smallest text hashes
    are taken, up to TRAINING_DOCUMENTS and TRAINING_CHARACTERS.
    """
    marked = labels.where("toxic IS NOT NULL").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    hashed = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("h"), F.length("text").alias("n"))
    texts = hashed.join(marked, "doc_id").groupBy("toxic", "h").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n"))
    by_hash = Window.partitionBy("toxic").orderBy("h")
    few = texts.withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= TRAINING_DOCUMENTS)
    few = few.withColumn("upto", F.sum("n").over(by_hash)).where(F.col("upto") <= TRAINING_CHARACTERS // 2)
    rows = docs.join(F.broadcast(few.select("doc_id", "toxic", "h")), "doc_id").where(F.xxhash64("text") == F.col("h"))
    sample = sorted((r["text"], r["toxic"]) for r in rows.select("text", "toxic").distinct().collect())
    return ToxicityModel(sample) if len({toxic for _, toxic in sample}) == 2 else None


def score_texts(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from TOXIC_FROM on) of every row, from its whole text alone.

    Null counts as empty. Without a model every score is 0. Repeated rows get the same score each.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            scores = model.score(texts) if model else np.zeros(len(texts))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64())})

    scored = rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def judge_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that learned from the labels of two of three folds.

    Returns doc_id, held_out (the row is in the fold not learned from), score and predicted.
    """
    learned = fold("doc_id", FOLDS) != HELD_OUT_FOLD
    model = fit_toxicity(docs.where(learned), labels.where(learned))
    held_out = F.coalesce(fold("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(False))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the documents table, learned from the labels table."""
    return judge_toxicity(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")))
