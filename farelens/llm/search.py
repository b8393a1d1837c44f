"""Rank all documents for each of many search texts, by the terms they share.

The index is partitioned by term: an owner holds the postings of terms of
about equal weight, cut into blocks of documents. The search texts travel in
bundles from owner to owner, the rarest terms first. A bundle carries its
accumulators, the scores so far of the documents that it has met, and each
owner adds what its terms contribute. What can't reach the best scores of its
block any more is left behind.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farelens.llm.rows import documents, stored
from farelens.llm.words import vocabulary_words
from farelens.sources.tables import read_table

BEST = 50
#: Share of a document's length, in percent, by which its term frequencies are damped.
LENGTH_PERCENT = 50
#: Lowest weights of the terms of each owner but the last: terms in about 0.2, 2 and 14 % of the documents.
OWNER_WEIGHTS = (6000, 4000, 2000)
#: No term contributes more than its weight times this.
MOST_IMPACT = 1_000_000
#: Search texts that travel together.
BUNDLE = 256
#: Most documents and about most postings of a block; they bound what a task holds.
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 8192, 1 << 21
#: Bits of the filter that keeps words of no search text out of the index. Its size is fixed; some words pass it by chance.
FILTER_BITS = 1 << 20

INDEX_SCHEMA = "block long, term long, place array<int>, n array<long>, tf array<long>, doc_id array<long>, texts long, words long"
STATE_SCHEMA = "block long, bundle long, slot array<int>, place array<int>, score array<long>"


def term_key(term: bytes) -> int:
    """A 64-bit key for a term, as a signed integer."""
    return xxh64_intdigest(term) - (1 << 63)


def search_terms(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``item`` (a number for each row), ``item_id`` and the different ``term`` keys of each search text, stored."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [set(vocabulary_words(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "item": batch.column("item"), "item_id": batch.column("item_id"),
                "terms": pa.array([[term_key(w) for w in words] for words in found], pa.list_(pa.int64())),
                "slots": pa.array([[crc32(w) % FILTER_BITS for w in words] for words in found], pa.list_(pa.int32()))})

    numbered = items.select(F.col(id_column).cast("long").alias("item_id"), F.col(text_column).alias("text"))
    numbered = numbered.withColumn("item", F.monotonically_increasing_id())
    found = numbered.mapInArrow(keys, "item long, item_id long, terms array<long>, slots array<int>")
    return stored(found.select("item", "item_id", F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("slots").alias("slot")))), "search-terms")


def index_blocks(docs: DataFrame, id_column: str, text_column: str, wanted: bytes) -> DataFrame:
    """The postings of blocks of documents, a row for each term that ``wanted`` lets pass; stored.

    A posting is the document's ``place`` in its block, its length ``n`` and the
    term's frequency ``tf``. Places follow the ids. Each block also has a row
    without a term: the ids, the ``texts`` with words and the ``words`` of all.
    """
    schema = docs.sparkSession.createDataFrame([], INDEX_SCHEMA).schema

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks = TaskContext.get().partitionId() << 24, count()
        ids, sizes, postings = [], [], []

        def block() -> pa.RecordBatch:
            order = sorted(range(len(ids)), key=lambda k: (ids[k] is None, ids[k] or 0))
            places = np.argsort(order)
            found = np.array(postings, "int64").reshape(-1, 3)
            found[:, 1] = places[found[:, 1]]
            found = found[np.lexsort((found[:, 1], found[:, 0]))]
            terms, first = np.unique(found[:, 0], return_index=True)
            ends = pa.array(np.append(first, len(found)), pa.int32())
            lengths = np.array(sizes, "int64")[order]

            def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
                return pa.concat_arrays([pa.ListArray.from_arrays(ends, pa.array(values, kind)), pa.nulls(1, pa.list_(kind))])

            def last(value: object, kind: pa.DataType) -> pa.Array:
                return pa.array([*[None] * len(terms), value], kind)

            return pa.RecordBatch.from_pydict({
                "block": np.full(len(terms) + 1, part + next(blocks)), "term": pa.array([*terms.tolist(), None], pa.int64()),
                "place": lists(found[:, 1], pa.int32()), "n": lists(lengths[found[:, 1]], pa.int64()), "tf": lists(found[:, 2], pa.int64()),
                "doc_id": last([ids[k] for k in order], pa.list_(pa.int64())),
                "texts": last(int((lengths > 0).sum()), pa.int64()), "words": last(int(lengths.sum()), pa.int64())})

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = vocabulary_words(text)
                postings += [(term_key(w), len(ids), tf) for w, tf in Counter(words).items() if wanted[crc32(w) % FILTER_BITS]]
                ids.append(doc_id)
                sizes.append(len(words))
                if len(ids) == BLOCK_DOCUMENTS or len(postings) >= BLOCK_POSTINGS:
                    yield block()
                    ids, sizes, postings = [], [], []
        if ids:
            yield block()

    return stored(docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(index, schema), "term-index")


def weigh_terms(terms: DataFrame, postings: DataFrame, texts: int) -> DataFrame:
    """What each owner has to know: for each ``term`` and ``bundle``, the ``weight`` and the search texts that hold the term.

    ``later`` is the sum of the weights that a search text still meets at later
    owners. Terms that no document has are left out.
    """
    frequencies = postings.groupBy("term").agg(F.sum(F.size("place")).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * texts + 2) / (2 * F.col("df") + 1)))
    owner = sum((F.col("weight") < least).cast("int") for least in OWNER_WEIGHTS)
    after = Window.partitionBy("item").orderBy(F.desc("owner")).rangeBetween(Window.unboundedPreceding, -1)
    weighed = terms.join(frequencies, "term").withColumn("weight", weight).withColumn("owner", owner)
    weighed = weighed.withColumn("later", F.coalesce(F.sum("weight").over(after), F.lit(0)))
    slot = F.struct((F.col("item") % BUNDLE).cast("int").alias("slot"), "later")
    return weighed.groupBy("owner", "term", "weight", F.floor(F.col("item") / BUNDLE).alias("bundle")).agg(F.collect_list(slot).alias("readers"))


def best_places(scores: np.ndarray, best: int, later: int) -> np.ndarray:
    """The places whose score can still be among the ``best`` of a block if up to ``later`` is added.

    If nothing is to come, they are the ``best`` themselves; of equal scores the first.
    """
    found = np.flatnonzero(scores)
    if len(found) <= best:
        return found
    least = np.partition(scores[found], -best)[-best]
    found = found[scores[found] + later >= least]
    return found if later else found[np.argsort(-scores[found], kind="stable")[:best]]


def rank_documents(
    docs: DataFrame, items: DataFrame, best: int = BEST, id_column: str = "doc_id", text_column: str = "text",
    item_id_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """The ``best`` documents for each search text: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Each row of ``items`` is a search text of its own; one without words, or
    whose words no document has, gets no rows. Null texts have no words.
    Repeated documents are ranked one by one; of equal scores the smaller id
    comes first, null ids last.
    """
    spark = docs.sparkSession
    terms = search_terms(items, item_id_column, item_text_column)
    wanted = bytearray(FILTER_BITS)
    for (slot,) in terms.select("slot").distinct().collect():
        wanted[slot] = 1
    index = index_blocks(docs, id_column, text_column, bytes(wanted))
    texts, words = index.agg(F.coalesce(F.sum("texts"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    postings = index.filter("term IS NOT NULL").select("block", "term", "place", "n", "tf")
    owned = stored(weigh_terms(terms.select("item", "term"), postings, texts), "weighed-terms")

    def visit(last: bool):
        def add(key: tuple, state: pa.Table, met: pa.Table) -> pa.Table:
            scores: defaultdict[int, np.ndarray] = defaultdict(lambda: np.zeros(BLOCK_DOCUMENTS, "int64"))
            later: dict[int, int] = {}
            for held in state.select(["slot", "place", "score"]).to_batches():
                slots, places, sums = (c.flatten().to_numpy() for c in held.columns)
                for slot in np.unique(slots).tolist():
                    scores[slot][places[slots == slot]] = sums[slots == slot]
            for row in met.select(["place", "n", "tf", "weight", "readers"]).to_batches():
                for place, n, tf, weight, readers in zip(*row.columns, strict=True):
                    place, n, tf = (x.values.to_numpy() for x in (place, n, tf))
                    damped = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * texts // words
                    gain = weight.as_py() * (1_000_000_000 * tf // (1000 * tf + 20 * damped))
                    for reader in readers.as_py():
                        scores[reader["slot"]][place] += gain
                        later[reader["slot"]] = reader["later"]
            kept = {s: best_places(x, best, 0 if last else later[s] * MOST_IMPACT) if last or s in later else np.flatnonzero(x)
                    for s, x in scores.items()}
            slots = [np.full(len(places), slot, "int32") for slot, places in kept.items()]
            sums = [scores[slot][places] for slot, places in kept.items()]
            none = np.zeros(0, "int64")
            return pa.table({
                "block": [key[0].as_py()], "bundle": [key[1].as_py()], "slot": pa.array([np.concatenate([none, *slots])], pa.list_(pa.int32())),
                "place": pa.array([np.concatenate([none, *kept.values()])], pa.list_(pa.int32())), "score": pa.array([np.concatenate([none, *sums])], pa.list_(pa.int64()))})
        return add

    state = spark.createDataFrame([], STATE_SCHEMA)
    for owner in range(len(OWNER_WEIGHTS) + 1):
        met = postings.join(owned.filter(F.col("owner") == owner).drop("owner"), "term")
        state = state.groupBy("block", "bundle").cogroup(met.groupBy("block", "bundle")).applyInArrow(visit(owner == len(OWNER_WEIGHTS)), STATE_SCHEMA)
    named = state.join(index.filter("term IS NULL").select("block", "doc_id"), "block").select(
        "bundle", F.inline(F.arrays_zip("slot", F.transform("place", lambda p: F.col("doc_id")[p]).alias("doc_id"), "score")))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ranked = named.select((F.col("bundle") * BUNDLE + F.col("slot")).alias("item"), "doc_id", "score").withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= best).join(terms.select("item", "item_id").distinct(), "item").select("item_id", "rank", "doc_id", "score")


def ranked_benchmark_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark"))
