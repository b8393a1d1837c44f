"""Find near-duplicate documents by the bits of their SimHash fingerprints.

Fingerprints that differ in few bits must nearly agree on one of several
groups of bits. By the general pigeonhole principle, for groups with
thresholds t that add up to ``max_bits - groups + 1``, any linked pair differs
in at most t bits of one group. Correlated bits share a group, and a dynamic
program over estimated candidate counts chooses the thresholds. Looking up
each group's bits, with up to t of them flipped, gives the candidates, whose
distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.components import connected_components
from farelens.llm.rows import documents, map_batches, stored

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
#: Buckets with more members are linked through shared neighbours instead of pair by pair.
BUCKET_MEMBERS = 48
#: Shingles whose bits are counted at once; bounds the memory that a long text takes.
SHINGLES_AT_ONCE = 1 << 15

_shingle_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text as a signed 64-bit integer; 0 if it has no words.

    A bit is set if it is set in more than half of the shingles' hashes.
    Repeated shingles count each time; a text with fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [words] if len(words) < shingle_words else zip(*(words[i:] for i in range(shingle_words)))
    hashes = np.fromiter(map(_shingle_hash, map(b" ".join, shingles)), "<u8")
    ones = np.zeros(BITS, "int64")
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        some = hashes[start : start + SHINGLES_AT_ONCE]
        ones += np.unpackbits(some.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="int32")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int, with_rows: bool) -> DataFrame:
    """``row``, ``doc_id`` and ``fingerprint`` of each document, stored; with the whole row as ``document`` on request."""

    def add(batch: pa.RecordBatch) -> Iterator[dict]:
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        found = [fingerprint(t, shingle_words) for t in columns.pop("text").to_pylist()]
        yield columns | {"fingerprint": found}

    chosen = [F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")]
    if with_rows:
        chosen.append(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    chosen = docs.select(*chosen)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema if f.name != "text")
    found = map_batches(chosen, add, f"{kept}, fingerprint long")
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "fingerprints")


def bit_counts(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each two bits how many have both set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view("u1").reshape(-1, 8), axis=1, bitorder="little").astype("float32")
            both += bits.T @ bits
            n += len(bits)
        cells = np.append(both.ravel(), n).astype("int64")
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(cells)), "n": cells})

    sums = distinct.select("fingerprint").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(BITS * BITS + 1)
    for cell, n in sums.collect():
        cells[cell] = n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, groups: int) -> list[list[int]]:
    """Split the bits into ``groups`` of about equal size, each bit beside those it correlates with most."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, found = list(range(BITS)), []
    for k in range(groups, 0, -1):
        group = [left.pop(0)]
        while len(group) < (len(left) + len(group)) / k:
            group.append(left.pop(int(np.argmax(correlation[np.ix_(left, group)].sum(1)))))
        found.append(group)
    return found


def allocate_thresholds(n: int, differ: np.ndarray, groups: list[list[int]], max_bits: int) -> tuple[float, list[int]]:
    """The estimated work and thresholds of the cheapest allocation.

    ``differ`` is how often two fingerprints differ in each bit. A threshold of
    -1 leaves a group out. Work is the rows looked up plus the candidate pairs.
    """
    options = []
    for group in groups:
        chance = np.array([1.0])  # of each number of differing bits in the group
        for bit in group:
            chance = np.convolve(chance, [1 - differ[bit], differ[bit]])
        work = [0.0]
        for t in range(min(max_bits, len(group)) + 1):
            work.append(n * sum(comb(len(group), k) for k in range(t + 1)) + n * n / 2 * chance[: t + 1].sum())
        options.append(work)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for work in options:
        reached: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t, more in enumerate(work, -1):
                if total + t not in reached or cost + more < reached[total + t][0]:
                    reached[total + t] = cost + more, [*chosen, t]
        best = reached
    return best[max_bits - len(groups) + 1]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def flips(bits: list[int], at_most: int) -> list[int]:
    """Masks of up to ``at_most`` of ``bits``, as signed integers."""
    return [_signed(sum(1 << b for b in some)) for k in range(at_most + 1) for some in combinations(bits, k)]


def plan_probes(n: int, both: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """(group mask, flipped bits) of every look-up: the cheapest plan over one to ``max_bits + 2`` groups."""
    share = np.diag(both) / max(n, 1)
    plans = []
    for k in range(1, max_bits + 3):
        groups = group_bits(n, both, k)
        plans.append((*allocate_thresholds(n, 2 * share * (1 - share), groups, max_bits), groups))
    _, thresholds, groups = min(plans, key=lambda p: p[0])
    return [
        (_signed(sum(1 << b for b in group)), flip)
        for group, t in zip(groups, thresholds, strict=True) for flip in flips(group, t)
    ]


def shared_neighbour_links(members: DataFrame, max_bits: int) -> DataFrame:
    """Links between all fingerprints within ``max_bits``, for crowded regions.

    Two values differ in at most 2r bits exactly if some value lies within r
    bits of both. Each fingerprint names all such values, and those that share
    one are linked to the smallest of them: rows grow with the members, never
    with their pairs. An odd distance leaves out one more bit in turn.
    """
    left_out = [0] if max_bits % 2 == 0 else [1 << b for b in range(BITS)]
    meeting = [
        F.struct(F.lit(_signed(out)).alias("out"), F.lit(flip).alias("flip"))
        for out in left_out
        for flip in flips([b for b in range(BITS) if not out >> b & 1], max_bits // 2)
    ]
    near = members.select("fingerprint", F.inline(F.array(*meeting))).select(
        "fingerprint", "out", F.expr("(fingerprint & ~out) ^ flip").alias("middle"))
    centre = near.groupBy("out", "middle").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).filter("a < b")
    return near.join(centre.select("out", "middle", "a"), ["out", "middle"]).filter("fingerprint <> a").select(
        "a", F.col("fingerprint").alias("b"))


def close_links(distinct: DataFrame, max_bits: int, bucket_members: int = BUCKET_MEMBERS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints of ``distinct`` at most ``max_bits`` apart."""
    probes = plan_probes(*bit_counts(distinct), max_bits)
    lookups = F.array(*(F.struct(F.lit(mask).alias("bits"), F.lit(flip).alias("flip")) for mask, flip in probes))
    looked_up = distinct.select("fingerprint", F.inline(lookups)).select(
        "fingerprint", "bits", F.expr("(fingerprint & bits) ^ flip").alias("value"))
    sizes = looked_up.groupBy("bits", "value").agg(F.count("*").alias("members")).filter("members > 1")
    shared = stored(looked_up.join(sizes, ["bits", "value"]), "candidates")
    pairs = (
        shared.filter(F.col("members") <= bucket_members)
        .groupBy("bits", "value").agg(F.collect_set("fingerprint").alias("near"))
        .select(F.explode("near").alias("a"), "near")
        .select("a", F.explode(F.expr(f"filter(near, b -> a < b AND bit_count(a ^ b) <= {max_bits})")).alias("b"))
    )
    crowded = shared.filter(F.col("members") > bucket_members).select("fingerprint").distinct()
    return pairs.union(shared_neighbour_links(crowded, max_bits))


def _grouped(found: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint``, ``component`` and the ``first`` row of its group, for each distinct fingerprint."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    distinct = stored(found.groupBy("fingerprint").agg(F.min(order).alias("first")), "distinct-fingerprints")
    labels = connected_components(close_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return labelled.drop("first").join(first, "component")


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """Each document's fingerprint and the smallest id it is linked to, over any number of steps.

    Returns one row for each row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``. Texts without words, null or
    not, have fingerprint zero and are linked like others. A group whose rows
    all lack an id has a null ``component_id``.
    """
    found = fingerprints(docs, id_column, text_column, shingle_words, with_rows=False)
    groups = _grouped(found, max_bits).select("fingerprint", F.col("first.doc_id").alias("component_id"))
    return found.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """``docs`` with one row of each group left: the one with the smallest id, and one of those that repeat it."""
    found = fingerprints(docs, id_column, text_column, shingle_words, with_rows=True)
    kept = _grouped(found.select("doc_id", "fingerprint", "row"), max_bits).select(F.col("first.row").alias("row")).distinct()
    return found.join(kept, "row", "left_semi").select("document.*")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of three words, at most two differing bits."""
    return near_duplicate_groups(documents(spark, sf_dir))
