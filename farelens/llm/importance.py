"""Draw the documents that look most like a target collection.

Words fall into buckets by their hash. A bucket that is more frequent in the
target than in the documents has a positive gain, and a document's weight is
the mean gain of its words. Adding Gumbel noise to the weights and taking the
highest scores draws documents at random in proportion to their weight.

Exact ranks come from parallel sorting by regular sampling: sorted runs give
regular samples, the samples give the bounds of segments, each segment is
merged by itself, and the sizes of the segments before it complete its ranks.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.rows import documents, map_batches, stored
from farelens.llm.words import vocabulary_words
from farelens.sources.tables import read_table

BUCKETS = 10_000
RUN_WORDS = 1
SEED = 2024
LEAST_WORDS = 20
DRAWN_PERCENT = 10
#: Regular samples for each segment of the sort; more make the segments more equal.
SAMPLES = 16


def feature_buckets(words: list[bytes], run_words: int, buckets: int) -> np.ndarray:
    """The bucket of each run of 1 to ``run_words`` words, repeats included."""
    runs = [words, *(map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False)) for n in range(2, run_words + 1))]
    return np.concatenate([np.fromiter(map(crc32, run), "u4") for run in runs]) % buckets


def bucket_counts(texts: DataFrame, text_column: str, run_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task sends its sums only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, "int64")
        for batch in batches:
            for text in batch.column(0).to_pylist():
                sums += np.bincount(feature_buckets(vocabulary_words(text), run_words, buckets), minlength=buckets)
        found = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"bucket": found.astype("int32"), "n": sums[found]})

    counted = texts.select(text_column).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    sums = np.zeros(buckets, "int64")
    for bucket, n in counted.collect():
        sums[bucket] = n
    return sums


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, both counts smoothed by one."""
    of_source, of_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * of_source / ((s + 1.0) * of_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], "int64")


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, the same for the same id; a null id counts as an empty one."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def rank_by_regular_sampling(rows: DataFrame, segments: int) -> DataFrame:
    """``rows`` with their ``rank``: 1, 2, 3 ... by falling ``score``, then rising ``doc_id``, then ``row``.

    ``row`` must be unique, so that a crowd of equal scores and ids can still
    be cut into segments. Null ids come last. The driver sees ``SAMPLES`` keys
    for each segment and the segments' sizes, not the rows.
    """
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    runs = stored(rows.sortWithinPartitions(*order).withColumn("place", place), "sorted-runs")
    step = max(1, runs.count() // (segments * SAMPLES))
    samples = runs.filter(F.col("place") % step == step // 2).select("score", "doc_id", "row")
    samples = sorted(_key(*sample) for sample in samples.collect())
    bounds = [samples[k * len(samples) // segments] for k in range(1, segments)] if samples else []

    def deal(batch: pa.RecordBatch) -> Iterator[dict]:
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        keys = map(_key, *(columns[c].to_pylist() for c in ("score", "doc_id", "row")))
        yield columns | {"segment": [bisect_right(bounds, k) for k in keys]}

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    dealt = map_batches(runs.drop("place"), deal, f"{kept}, segment int")
    sizes = dict(dealt.groupBy("segment").count().collect())
    before = F.lit(list(accumulate((sizes.get(k, 0) for k in range(segments)), initial=0)))
    merged = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    return dealt.withColumn("rank", merged + before[F.col("segment")]).drop("segment")


def _key(score: int, doc_id: int | None, row: int) -> tuple[int, bool, int, int]:
    return -score, doc_id is None, doc_id or 0, row


def resample(
    docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", target_text_column: str = "text",
    run_words: int = RUN_WORDS, buckets: int = BUCKETS, least_words: int = LEAST_WORDS, percent: int = DRAWN_PERCENT, seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words so that they resemble ``target``.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_features``,
    ``weight``, ``score`` and ``rank``, which is null for documents that aren't
    drawn. Texts without words, null or not, have weight 0. Repeated rows get
    a rank each. Other columns of ``docs`` don't matter.
    """
    gains = bucket_gains(bucket_counts(docs, text_column, run_words, buckets), bucket_counts(target, target_text_column, run_words, buckets))

    def weigh(batch: pa.RecordBatch) -> Iterator[dict]:
        ids, out = batch.column(0).to_pylist(), []
        for doc_id, text in zip(ids, batch.column(1).to_pylist(), strict=True):
            words = vocabulary_words(text)
            found = feature_buckets(words, run_words, buckets)
            weight = int(gains[found].sum()) // len(found) if words else 0
            out.append((len(found), len(words) >= least_words, weight, weight + noise(doc_id, seed)))
        n_features, eligible, weights, scores = zip(*out, strict=True) if out else ((), (), (), ())
        yield {"doc_id": ids, "n_features": n_features, "eligible": eligible, "weight": weights, "score": scores}

    chosen = docs.select(F.col(id_column).cast("long"), text_column)
    scored = map_batches(chosen, weigh, "doc_id long, n_features long, eligible boolean, weight long, score long")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "importance-scores")
    eligible = scored.filter("eligible")
    drawn = percent * eligible.count() // 100
    segments = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = rank_by_regular_sampling(eligible, segments).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.filter("NOT eligible").withColumn("rank", F.lit(None).cast("long"))).select(
        "doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a tenth of the documents so that their words are distributed like those of the benchmark."""
    return resample(documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark"))
