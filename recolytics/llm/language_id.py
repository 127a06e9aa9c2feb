"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word in both directions and gives every byte position a
probability for each language; a document's probabilities are the means over
all its positions. Equal words get equal labels, so a task runs the network
once for each distinct word it meets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# Training sample: most documents of a language, and most words of each, evenly spread over the text.
MAX_DOCUMENTS = 400
MAX_WORDS = 120
HIDDEN = 16
STEPS = 1500
BATCH = 256
# Longer words are read in parts of so many bytes.
MAX_WORD_BYTES = 24
REMEMBERED_WORDS = 500_000

LETTERS = re.compile(r"[^\W\d_]+")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteGRU:
    """One direction feeds on the word's bytes, the other on the reversed bytes; both feed the position labels."""

    def __init__(self, languages: int, hidden: int = HIDDEN, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.hidden = hidden
        self.weights = {"out": small(2 * hidden, languages), "bias": np.zeros(languages, np.float32)}
        for side in ("forward", "backward"):
            self.weights |= {f"{side}_in": small(256, 3 * hidden), f"{side}_state": small(hidden, 3 * hidden)}

    def _read(self, side: str, words: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each byte (position first), and what the way back needs."""
        h, size = np.zeros((len(words), self.hidden), np.float32), self.hidden
        taps, states = [], np.empty((words.shape[1], len(words), size), np.float32)
        for t in range(words.shape[1]):
            x, s = self.weights[f"{side}_in"][words[:, t]], h @ self.weights[f"{side}_state"]
            gates = _sigmoid(x[:, : 2 * size] + s[:, : 2 * size])
            reset, keep = gates[:, :size], gates[:, size:]
            new = np.tanh(x[:, 2 * size :] + reset * s[:, 2 * size :])
            taps.append((h, reset, keep, new, s[:, 2 * size :]))
            h = states[t] = new + keep * (h - new)
        return states, taps

    def _label(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        """Probabilities (position, word, language) with what the way back needs."""
        ahead, taps = self._read("forward", words)
        back, back_taps = self._read("backward", words[:, ::-1])
        both = np.concatenate([ahead, back[::-1]], axis=2)
        logits = both @ self.weights["out"] + self.weights["bias"]
        odds = np.exp(logits - logits.max(axis=2, keepdims=True))
        return odds / odds.sum(axis=2, keepdims=True), both, taps, back_taps

    def gradients(self, words: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the mean cross entropy over all positions."""
        chance, both, taps, back_taps = self._label(words)
        chance[:, np.arange(len(words)), labels] -= 1
        chance /= chance.shape[0] * chance.shape[1]
        grads = {"out": np.tensordot(both, chance, ((0, 1), (0, 1))), "bias": chance.sum((0, 1))}
        of_both, size = chance @ self.weights["out"].T, self.hidden
        for side, seen, of_states, tap in (
            ("forward", words, of_both[:, :, :size], taps),
            ("backward", words[:, ::-1], of_both[::-1, :, size:], back_taps),
        ):
            of_in, of_state = np.zeros((256, 3 * size), np.float32), np.zeros((size, 3 * size), np.float32)
            of_h = np.zeros((len(words), size), np.float32)
            for t in reversed(range(words.shape[1])):
                h, reset, keep, new, recalled = tap[t]
                of_h = of_h + of_states[t]
                of_new = of_h * (1 - keep) * (1 - new * new)
                of_keep = of_h * (h - new) * keep * (1 - keep)
                of_reset = of_new * recalled * reset * (1 - reset)
                np.add.at(of_in, seen[:, t], np.concatenate([of_reset, of_keep, of_new], axis=1))
                through = np.concatenate([of_reset, of_keep, of_new * reset], axis=1)
                of_state += h.T @ through
                of_h = of_h * keep + through @ self.weights[f"{side}_state"].T
            grads |= {f"{side}_in": of_in, f"{side}_state": of_state}
        return grads

    def position_sums(self, words: np.ndarray) -> np.ndarray:
        """Probabilities of each language summed over a word's positions, for words of one length."""
        return self._label(words)[0].sum(axis=0)


def _parts(word: str) -> list[bytes]:
    raw = word.encode()
    return [raw[i : i + MAX_WORD_BYTES] for i in range(0, len(raw), MAX_WORD_BYTES)]


def train(words: list[tuple[str, int]], languages: int, steps: int = STEPS, seed: int = 11) -> ByteGRU:
    """Fit the network to (word, language number) pairs with Adam; every batch holds words of one length."""
    by_length: dict[int, list[tuple[bytes, int]]] = {}
    for word, language in words:
        for part in _parts(word):
            by_length.setdefault(len(part), []).append((part, language))
    sets = [
        (np.frombuffer(b"".join(p for p, _ in group), np.uint8).reshape(-1, length), np.array([y for _, y in group]))
        for length, group in sorted(by_length.items())
    ]
    positions = np.array([x.size for x, _ in sets], float)
    model, rng = ByteGRU(languages, seed=seed), np.random.default_rng(seed)
    first = {k: np.zeros_like(w) for k, w in model.weights.items()}
    second = {k: np.zeros_like(w) for k, w in model.weights.items()}
    for step in range(1, steps + 1):
        x, y = sets[rng.choice(len(sets), p=positions / positions.sum())]
        pick = rng.integers(len(x), size=BATCH)
        rate = 0.01 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for name, g in model.gradients(x[pick], y[pick]).items():
            first[name] = 0.9 * first[name] + 0.1 * g
            second[name] = 0.999 * second[name] + 0.001 * g * g
            model.weights[name] -= (rate * first[name] / (np.sqrt(second[name]) + 1e-8)).astype(np.float32)
    return model


class DocumentLabeller:
    """Pools word probabilities into document probabilities, remembering the words it has seen."""

    def __init__(self, model: ByteGRU, languages: list[str]) -> None:
        self.model, self.languages = model, languages
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.sums = np.zeros((0, len(self.languages)), np.float32)

    def _learn(self, new: list[str]) -> None:
        by_length: dict[int, tuple[list[bytes], list[int]]] = {}
        for at, word in enumerate(new):
            for part in _parts(word):
                parts, owners = by_length.setdefault(len(part), ([], []))
                parts.append(part)
                owners.append(at)
        sums = np.zeros((len(new), len(self.languages)), np.float32)
        for length, (parts, owners) in by_length.items():
            for i in range(0, len(parts), 4096):
                block = np.frombuffer(b"".join(parts[i : i + 4096]), np.uint8).reshape(-1, length)
                np.add.at(sums, owners[i : i + 4096], self.model.position_sums(block))
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
        self.sums = np.concatenate([self.sums, sums])

    def label(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and its mean probability for each text; `und` and 0 for texts without a letter."""
        if len(self.number) > REMEMBERED_WORDS:
            self._forget()
        found = [LETTERS.findall(text.lower()) for text in texts]
        if new := list({w for words in found for w in words if w not in self.number}):
            self._learn(new)
        languages, scores = [], []
        for words in found:
            if not any(char.isalpha() for word in words for char in word):
                languages.append(UNKNOWN)
                scores.append(0.0)
                continue
            pooled = self.sums[np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))].sum(0, np.float64)
            best = int(pooled.argmax())
            languages.append(self.languages[best])
            scores.append(min(1.0, float(pooled[best] / pooled.sum())))
        return languages, scores


def _sample_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [LETTERS.findall(text.lower()) for text in batch["text"].to_pylist()]
        spread = [w[:: -(-len(w) // MAX_WORDS) or 1] for w in words]
        yield pa.record_batch({"lang": batch["lang"], "words": pa.array(spread, pa.list_(pa.string()))})


def fit_languages(labelled: DataFrame) -> tuple[ByteGRU, list[str]] | None:
    """Train on a bounded sample of rows with text and lang; None if there are none.

    The sample has, for each language, the MAX_DOCUMENTS distinct texts of
    smallest hash and at most MAX_WORDS words from all over each of them.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang", F.xxhash64("text").alias("h"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    texts = rows.select("lang", "h").distinct()
    chosen = texts.withColumn("nth", nth).where(F.col("nth") <= MAX_DOCUMENTS).select("lang", "h")
    sample = rows.join(F.broadcast(chosen), ["lang", "h"], "left_semi").dropDuplicates(["lang", "h"])
    learned = sample.select("lang", "text").mapInArrow(_sample_words, "lang string, words array<string>").collect()
    languages = sorted({r["lang"] for r in learned if r["words"]})
    if not languages:
        return None
    words = sorted((w, languages.index(r["lang"])) for r in learned for w in r["words"])
    return train(words, len(languages)), languages


def label_languages(docs: DataFrame, model: tuple[ByteGRU, list[str]] | None) -> DataFrame:
    """doc_id, lang_pred, score and has_letter of every row, from its whole text alone.

    Null texts and texts without a letter are `und` with score 0, as is every
    text if there is no model. Repeated rows get the same label each.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = DocumentLabeller(*model) if model else None
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                texts = part["text"].to_pylist()
                languages, scores = labeller.label(texts) if labeller else ([UNKNOWN] * len(texts), [0.0] * len(texts))
                yield pa.record_batch({
                    "doc_id": part["doc_id"],
                    "lang_pred": pa.array(languages, pa.string()),
                    "score": pa.array(scores, pa.float64()),
                    "has_letter": pa.array([any(map(str.isalpha, text)) for text in texts], pa.bool_()),
                })

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double, has_letter boolean")


def fold(key: str, folds: int = 5):
    """Fold number of a row, from its key alone."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % F.lit(folds)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Label every document with a model that learned from four of five folds of the labelled ones.

    Returns doc_id, held_out (the row is in the fold not learned from),
    lang_pred, score and has_letter (without one, no model can tell the language).
    """
    model = fit_languages(docs.where(fold("doc_id") != 0))
    return label_languages(docs, model).select(
        "doc_id", F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "has_letter"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the documents table."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet")).drop("has_letter")
