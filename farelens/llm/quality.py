"""Keep documents of good quality: fixed rules first, then a trained classifier.

The classifier is a logistic regression on hashed words and character n-grams,
trained on labelled documents. Its scores are calibrated to probabilities on
labelled documents that it hasn't learned from, and held against a threshold.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.rows import documents, map_batches
from farelens.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_FROM = 0.5
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
#: Labelled documents learned from at most, about.
TRAINING_DOCUMENTS = 4_000
BUCKETS = 1 << 18
GRAMS = (1, 2, 3)
STEPS = 300
CACHED_WORDS = 400_000
RULE_COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found more than once."""
    runs = list(zip(words, words[1:], words[2:]))
    if len({*runs}) == len(runs):
        return 0
    counts, marked = Counter(runs), bytearray(len(words))
    for i, run in enumerate(runs):
        if counts[run] > 1:
            marked[i : i + 3] = b"\1\1\1"
    return sum(marked)


def text_measures(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """The values of ``RULE_COLUMNS`` for a text and its words."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len({*lines}),
        repeated_words(words),
    )


def word_buckets(word: bytes) -> list[int]:
    """Buckets of the word and of its character n-grams, the word's ends marked."""
    letters = f"\x02{word.decode()}\x03"
    grams = (letters[i : i + n] for n in GRAMS for i in range(len(letters) - n + 1))
    return [zlib.crc32(word, 1) % BUCKETS, *(zlib.crc32(g.encode()) % BUCKETS for g in grams)]


def text_buckets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and how often a word has each, on average."""
    words = Counter(text.encode().split())
    found: Counter[int] = Counter()
    for word, n in words.items():
        for bucket in word_buckets(word):
            found[bucket] += n
    total = max(1, words.total())
    return np.array([*found], "<i4"), np.array([*found.values()], "<f4") / total


def fit_logistic(at: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """Weights and, last, the bias of a logistic regression; entry k of row ``at[k]`` is ``values[k]`` in ``columns[k]``."""
    theta, moment, scale = (np.zeros(size + 1) for _ in range(3))
    for step in range(1, STEPS + 1):
        logits = np.bincount(at, theta[columns] * values, len(labels)) + theta[-1]
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / len(labels)
        slope = np.bincount(columns, error[at] * values, size + 1) + 1e-6 * theta
        slope[-1] = error.sum()
        moment, scale = 0.9 * moment + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        theta -= 0.1 * moment / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-9)
    return theta


def calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn logits into probabilities, with labels drawn in a little from 0 and 1."""
    good = labels.sum()
    targets = np.where(labels > 0, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    at = np.arange(len(labels))
    spread = max(float(np.abs(logits).mean()), 1e-6)
    slope, shift = fit_logistic(at, np.zeros(len(at), "int64"), logits / spread, targets, 1)
    return float(slope / spread), float(shift)


def train_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality") -> np.ndarray:
    """Weight of each bucket and, last, the bias, so that the logistic of their sum is the chance of good quality.

    At most about ``TRAINING_DOCUMENTS`` labelled rows are drawn, by a hash of
    their id; three quarters train the classifier and the others calibrate it.
    Without both kinds of label, every text gets the same chance.
    """
    marked = labels.filter(F.col(label_column).isNotNull()).select(F.col(id_column).alias("labelled_id"), F.col(label_column).cast("int").alias("good"))
    kept = min(1.0, TRAINING_DOCUMENTS / max(1, marked.count()))
    drawn = F.pmod(F.xxhash64("labelled_id", F.lit("quality sample")), F.lit(1_000_000)) / 1_000_000
    marked = marked.filter(drawn < kept).groupBy("labelled_id").agg(F.min("good").alias("good"))
    sample = docs.select(F.col(id_column).alias("labelled_id"), F.col(text_column).alias("text")).filter("text IS NOT NULL")
    sample = sample.join(F.broadcast(marked), "labelled_id").select(
        "text", "good", (F.pmod(F.xxhash64("labelled_id", F.lit("calibration")), F.lit(4)) == 0).alias("later"))

    def encode(batch: pa.RecordBatch) -> Iterator[dict]:
        found = [text_buckets(t) for t in batch.column(0).to_pylist()]
        yield {"good": batch.column(1), "later": batch.column(2),
               "buckets": [b.tobytes() for b, _ in found], "shares": [s.tobytes() for _, s in found]}

    rows = sorted(map_batches(sample, encode, "good int, later boolean, buckets binary, shares binary").collect())
    theta = np.zeros(BUCKETS + 1)
    good = sum(r.good for r in rows)
    if good in (0, len(rows)):
        theta[-1] = math.log((good + 0.5) / (len(rows) - good + 0.5))
        return theta

    def entries(some: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        at = np.repeat(np.arange(len(some)), [len(r.buckets) // 4 for r in some])
        return (at, np.frombuffer(b"".join(r.buckets for r in some), "<i4"),
                np.frombuffer(b"".join(r.shares for r in some), "<f4"), np.array([r.good for r in some], "float64"))

    theta = fit_logistic(*entries([r for r in rows if not r.later] or rows), BUCKETS)
    at, columns, values, labels_later = entries([r for r in rows if r.later] or rows)
    slope, shift = calibrate(np.bincount(at, theta[columns] * values, len(labels_later)) + theta[-1], labels_later)
    theta *= slope
    theta[-1] += shift
    return theta


class QualityScorer:
    """Scores whole texts and remembers each word's share of the score."""

    def __init__(self, theta: np.ndarray):
        self.theta = theta
        self.known: dict[bytes, float] = {}

    def chance(self, words: list[bytes]) -> float:
        new = {*words}.difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = {*words}
        for word in new:
            self.known[word] = float(self.theta[word_buckets(word)].sum())
        logit = math.fsum(map(self.known.__getitem__, words)) / max(1, len(words)) + self.theta[-1]
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))


_scorers: dict[int, QualityScorer] = {}


def score_quality(docs: DataFrame, theta: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, the measures behind the rules, ``base_failed``, ``quality`` and ``kept`` for each row of ``docs``.

    A text fails the rules if it has fewer than ``MIN_WORDS`` words or more
    than ``MAX_REPEATED_PERCENT`` percent of repeated words; a null text has none.
    """
    sent = docs.sparkSession.sparkContext.broadcast(theta)
    key = zlib.crc32(theta.tobytes())

    def score(batch: pa.RecordBatch) -> Iterator[dict]:
        if key not in _scorers:
            _scorers.clear()
            _scorers[key] = QualityScorer(sent.value)
        rows = []
        for text in batch.column(1).to_pylist():
            words = (text or "").encode().split()
            measures = text_measures(text or "", words)
            failed = measures[0] < MIN_WORDS or 100 * measures[4] > MAX_REPEATED_PERCENT * measures[0]
            chance = _scorers[key].chance(words)
            rows.append((*measures, failed, chance, not failed and chance >= KEEP_FROM))
        if rows:
            names = [c.split()[0] for c in RULE_COLUMNS.split(", ")] + ["base_failed", "quality", "kept"]
            yield {"doc_id": batch.column(0)} | dict(zip(names, zip(*rows, strict=True), strict=True))

    return map_batches(docs.select(F.col(id_column).cast("long"), text_column), score,
                       f"doc_id long, {RULE_COLUMNS}, base_failed boolean, quality double, kept boolean")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict for every document, with a classifier trained on the labelled ones."""
    docs = documents(spark, sf_dir)
    theta = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, theta).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
