"""Score texts for toxicity with a classifier that ignores which group a text names.

The features are words and word beginnings that labelled documents tie to
toxicity. In training, each sentence that names a group is also read with
another group in its place, and any change of the score is penalised. A
neutral mention of a group therefore doesn't count against a text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.language import letter_words
from farelens.llm.rows import documents, in_fold, map_batches
from farelens.sources.tables import read_table

#: Names of groups, by language. A counterfactual puts the next name of the same list in place of each.
IDENTITY_TERMS = (
    ("women", "men", "christians", "muslims", "jews", "hindus", "immigrants", "refugees", "gays", "lesbians", "blacks", "whites", "asians", "disabled"),
    ("woman", "man", "christian", "muslim", "jewish", "hindu", "immigrant", "refugee", "gay", "lesbian", "black", "white", "asian"),
    ("frauen", "männer", "christen", "muslime", "juden", "hindus", "migranten", "flüchtlinge", "schwule", "lesben", "behinderte"),
    ("femmes", "hommes", "chrétiens", "musulmans", "juifs", "immigrés", "réfugiés", "homosexuels", "lesbiennes", "handicapés"),
    ("mujeres", "hombres", "cristianos", "musulmanes", "judíos", "inmigrantes", "refugiados", "homosexuales", "lesbianas", "discapacitados"),
)
SWAPS = {term: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS for i, term in enumerate(terms)}
#: Labelled documents learned from at most, about; and features kept, those most tied to the label first.
TRAINING_DOCUMENTS = 20_000
MAX_FEATURES = 20_000
#: Least log-likelihood ratio of a feature. It is low, because few labelled texts can share the insults of a language; the
#: weight penalty handles features that are there by chance.
EVIDENCE = 3.0
STEMS = (4, 5, 6)
SWAP_PENALTY = 1.0
WEIGHT_PENALTY = 1e-5
STEPS = 600
CACHED_WORDS = 500_000


def word_features(word: str) -> list[str]:
    """The word itself, and its beginnings marked with a hyphen."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)]


def text_features(words: Iterable[str]) -> set[str]:
    return {f for w in words for f in word_features(w)}


def select_features(labelled: DataFrame) -> tuple[list[str], float]:
    """The features most tied to the label over ``text`` and ``toxic``, and the share of toxic rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        toxic: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            found = pa.RecordBatch.from_pydict({
                "feature": pa.array(seen.keys(), "string"), "n": pa.array(seen.values(), "int64"),
                "toxic": pa.array([toxic[f] for f in seen], "int64")})
            seen.clear()
            toxic.clear()
            return found

        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = {*text_features({*letter_words(text)}), ""}  # the empty feature counts the rows
                seen.update(found)
                if label:
                    toxic.update(found)
                if len(seen) > CACHED_WORDS:
                    yield counted()
        yield counted()

    counts = labelled.select("text", "toxic").mapInArrow(count, "feature string, n long, toxic long")
    counts = counts.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).cache()
    whole = counts.filter("feature = ''").first()
    if not whole or whole.toxic in (0, whole.n):
        counts.unpersist()
        return [], whole.toxic / whole.n if whole and whole.n else 0.0
    rate = whole.toxic / whole.n

    def surprise(k: str, expected: str) -> str:
        return f"IF({k} > 0, {k} * ln({k} / ({expected})), 0)"

    evidence = F.expr(f"2 * ({surprise('toxic', f'n * {rate!r}D')} + {surprise('(n - toxic)', f'n * {1 - rate!r}D')})")
    chosen = counts.filter("feature <> ''").withColumn("evidence", evidence).filter(F.col("evidence") >= EVIDENCE)
    features = [r.feature for r in chosen.orderBy(F.desc("evidence"), "feature").limit(MAX_FEATURES).collect()]
    counts.unpersist()
    return features, rate


def fit_weights(rows: list[list[int]], labels: np.ndarray, pairs: list[tuple[list[int], list[int]]], features: int,
                rate: float) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of features; ``pairs`` are texts before and after a swap of group names."""
    weights, bias = np.zeros(features), math.log((rate + 1e-6) / (1 - rate + 1e-6))
    if not features or not rows:
        return weights, bias
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    columns = np.array([f for r in rows for f in r], "int64")
    changed = [(i, f, sign) for i, pair in enumerate(pairs) for sign, side in zip((1, -1), pair) for f in side]
    pair_at, pair_columns, signs = (np.array(x, "int64") for x in zip(*changed)) if changed else (np.zeros(0, "int64"),) * 3
    moment, scale, theta = np.zeros(features + 1), np.zeros(features + 1), np.append(weights, bias)
    for step in range(1, STEPS + 1):
        logits = np.bincount(at, theta[columns], len(rows)) + theta[-1]
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / len(rows)
        slope = np.bincount(columns, error[at], features + 1) + WEIGHT_PENALTY * np.append(theta[:-1], 0)
        slope[-1] = error.sum()
        if len(pairs):
            change = np.bincount(pair_at, signs * theta[pair_columns], len(pairs))
            slope += np.bincount(pair_columns, 2 * SWAP_PENALTY / len(pairs) * signs * change[pair_at], features + 1)
        moment, scale = 0.9 * moment + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        theta -= 0.1 * moment / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-9)
    return theta[:-1], float(theta[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic") -> tuple[dict[str, float], float]:
    """Feature weights and bias, learned from ``docs`` that have a label.

    At most about ``TRAINING_DOCUMENTS`` labelled rows are drawn, by a hash of
    their id. Rows with a null id, text or label are left out. Without both
    kinds of label, no feature counts and every score is the share of toxic rows.
    """
    marked = labels.filter(F.col(label_column).isNotNull()).select(F.col(id_column).alias("labelled_id"), F.col(label_column).alias("toxic"))
    kept = min(1.0, TRAINING_DOCUMENTS / max(1, marked.count()))
    drawn = F.pmod(F.xxhash64("labelled_id", F.lit("toxicity sample")), F.lit(1_000_000)) / 1_000_000
    marked = marked.filter(drawn < kept).groupBy("labelled_id").agg(F.max("toxic").alias("toxic"))
    sample = docs.select(F.col(id_column).alias("labelled_id"), F.col(text_column).alias("text")).filter("text IS NOT NULL")
    sample = sample.join(F.broadcast(marked), "labelled_id").select("text", "toxic")
    features, rate = select_features(sample)
    number = docs.sparkSession.sparkContext.broadcast({f: i for i, f in enumerate(features)})

    def encode(batch: pa.RecordBatch) -> Iterator[dict]:
        known = number.value
        out: dict[str, list] = {"toxic": batch.column(1), "features": [], "swapped": []}
        for text in batch.column(0).to_pylist():
            words = {*letter_words(text)}
            out["features"].append(sorted(known[f] for f in text_features(words) if f in known))
            other = {SWAPS.get(w, w) for w in words}
            out["swapped"].append(None if other == words else sorted(known[f] for f in text_features(other) if f in known))
        yield out

    rows = map_batches(sample.withColumn("toxic", F.col("toxic").cast("int")), encode,
                       "toxic int, features array<int>, swapped array<int>").collect()
    pairs = [(r.features, r.swapped) for r in rows if r.swapped is not None]
    weights, bias = fit_weights([r.features for r in rows], np.array([r.toxic for r in rows], "float64"), pairs, len(features), rate)
    return dict(zip(features, weights.tolist(), strict=True)), bias


class ToxicityScorer:
    """Scores whole texts and remembers which features each word has."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.known: dict[str, tuple[str, ...]] = {}

    def _features(self, word: str) -> tuple[str, ...]:
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        found = self.known[word] = tuple(f for f in word_features(word) if f in self.weights)
        return found

    def score(self, text: str | None) -> float:
        known = self.known.get
        found: set[str] = set()
        for word in {*letter_words(text)}:
            features = known(word)
            found.update(self._features(word) if features is None else features)
        logit = self.bias + sum(map(self.weights.__getitem__, sorted(found)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))


_scorers: dict[int, ToxicityScorer] = {}


def score_toxicity(docs: DataFrame, weights: dict[str, float], bias: float, text_column: str = "text") -> DataFrame:
    """``docs`` with its columns in the struct ``document``, beside ``score``; a null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast((weights, bias))
    key = hash((bias, tuple(weights.items())))
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), F.col(text_column).alias("text"))

    def score(batch: pa.RecordBatch) -> Iterator[dict]:
        if key not in _scorers:
            _scorers.clear()
            _scorers[key] = ToxicityScorer(*sent.value)
        yield {"document": batch.column(0), "score": list(map(_scorers[key].score, batch.column(1).to_pylist()))}

    return map_batches(whole, score, f"document {whole.schema['document'].dataType.simpleString()}, score double")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels of four fifths of them; ``held_out`` marks the others."""
    docs, held_out = documents(spark, sf_dir).select("doc_id", "text"), in_fold("doc_id", 5, 0)
    weights, bias = train_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    scored = score_toxicity(docs, weights, bias).select("document.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
