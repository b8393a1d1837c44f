"""Remove long passages that stand more than once in a corpus, with a suffix array of the places where they can be.

A window is any string of ``length`` bytes. Windows are cut into runs that
share a landmark: the smallest hash of the shorter strings inside them. Equal
windows have equal landmarks, so runs whose landmark is unique hold no
repeated window. Runs that are equal as a whole are repeated as a whole. What
is left are the edges of repeated passages. Their suffixes are sorted, first
by multikey quicksort on 8 bytes at a time to a shallow depth, then groups
that still agree by a blind trie, and equal windows stand side by side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from farelens.llm.rows import documents, map_batches, stored

LENGTH = 200
#: Bytes of the strings whose smallest hash is the landmark of a window.
LANDMARK = 96
#: Depth to which suffixes are sorted by quicksort before tries take over.
SHALLOW = 32
#: Suffixes that one task sorts, about.
TASK_SUFFIXES = 1_000_000
#: Edges with the same landmark that one task sorts; larger crowds are cut up first.
CROWD = 1_000
#: Bytes that are hashed at once; they fit into a processor's cache.
PIECE = 1 << 16

#: Bits for a place in such a piece.
_PLACE = np.uint64((1 << 17) - 1)
_STEP = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1 << 63, size=256, dtype="uint64") * np.uint64(2) + np.uint64(1)
RUN_SCHEMA = "text long, landmark long, whole long, start int, windows int"
SPAN_SCHEMA = "text long, start int, windows int"
EDGE_SCHEMA = "landmark long, start int, windows int, crowded boolean, text long, bytes binary"


class RollingHashes:
    """Hashes of all strings of some lengths in a text. A string of two parts has the first part's hash, shifted, plus the second's."""

    def __init__(self, text: np.ndarray, longest: int):
        self.by_size = {1: _BYTES[text]}
        size = 1
        while 2 * size <= longest:
            half = self.by_size[size]
            self.by_size[2 * size] = half[:-size] * self._shift(size) + half[size:]
            size *= 2

    @staticmethod
    @cache
    def _shift(size: int) -> np.uint64:
        return np.uint64(pow(_STEP, size, 1 << 64))

    def of(self, size: int) -> np.ndarray:
        """The hash of the string of ``size`` bytes at each place that has one."""
        n = len(self.by_size[1]) - size + 1
        found, done = None, 0
        for part in sorted(self.by_size, reverse=True):
            while size - done >= part:
                more = self.by_size[part][done : done + n]
                found, done = more if found is None else found * self._shift(part) + more, done + part
        return found


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The same hashes in an order that doesn't follow their first bytes."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    n, size = len(values) - width + 1, 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:n], values[width - size : width - size + n])


def landmark_runs(texts: list[bytes], length: int, landmark: int) -> tuple[np.ndarray, ...]:
    """The runs of windows of some texts: number of the text, landmark, hash of the whole run, first place, number of windows.

    The windows of a run have their landmark at the same place; of equal hashes
    the first counts, so a passage that repeats itself at once has many runs.
    Texts shorter than ``length`` have none.
    """
    ends = np.cumsum([len(t) for t in texts])
    data, pieces = np.frombuffer(b"".join(texts), "u1"), []
    for start in range(0, len(data) - length + 1, PIECE):
        hashes = RollingHashes(data[start : start + PIECE + length - 1], length)
        marks = mixed(hashes.of(landmark))
        places = np.arange(len(marks), dtype="uint64")
        at = smallest_within(marks & ~_PLACE | places, length - landmark + 1) & _PLACE
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        pieces.append((first + start, marks[at[first].astype("int64")], hashes.of(length)))
    if not pieces:
        return (np.zeros(0, "int64"),) * 5
    first, marks, windows = (np.concatenate(p) for p in zip(*pieces, strict=True))
    cuts = np.concatenate([first, ends, ends - length + 1])
    cuts = np.unique(cuts[(cuts >= 0) & (cuts < len(windows))])
    marks, first, n = marks[np.searchsorted(first, cuts, "right") - 1], cuts, np.diff(np.append(cuts, len(windows)))
    text = np.searchsorted(ends, first, "right")
    inside = first + length <= ends[text]  # not over the end of its text
    marks, first, n, text = marks[inside], first[inside], n[inside], text[inside]
    whole = mixed(windows[first] * np.uint64(_STEP) + windows[first + n - 1]) + n.astype("uint64")  # two windows cover the run
    return text, marks.view("int64"), whole.view("int64"), first - np.append(0, ends)[text], n


def multikey_groups(data: np.ndarray, starts: np.ndarray, depth: int) -> list[np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes, a multiple of 8; gives the groups that agree on them.

    Each round splits all groups by their next 8 bytes. Suffixes that are alone
    in their group are left out. ``data`` needs ``depth`` bytes after each start.
    """
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    order, group = np.arange(len(starts)), np.zeros(len(starts), "int64")
    for done in range(0, depth, 8):
        word = words[starts[order] + done].astype("u8")
        by = np.lexsort((word, group))
        order, word, group = order[by], word[by], group[by]
        new = np.append(True, (word[1:] != word[:-1]) | (group[1:] != group[:-1]))[: len(order)]
        shared = ~new | ~np.append(new[1:], True)[: len(order)]
        order, group = order[shared], np.cumsum(new)[shared]
    return np.split(order, np.flatnonzero(np.diff(group)) + 1) if len(order) else []


def trie_order(suffixes: list[bytes]) -> list[list[int]]:
    """The numbers of equally long strings in their order, equal strings together, by a blind trie.

    Inner nodes know only the place where their strings part. A new string goes
    down by the bytes at these places, is compared with one string that it
    meets, and is put in where the two part.
    """
    top: tuple | list = [int.from_bytes(suffixes[0]), 0]
    size = len(suffixes[0])
    for k in range(1, len(suffixes)):
        suffix, path, at = suffixes[k], [], top
        while type(at) is tuple:
            path.append(at)
            at = at[1].get(suffix[at[0]]) or next(iter(at[1].values()))
        number = int.from_bytes(suffix)
        if number == at[0]:
            at.append(k)
            continue
        part = size - ((number ^ at[0]).bit_length() + 7) // 8
        above = [node for node in path if node[0] <= part]
        if above and above[-1][0] == part:
            above[-1][1][suffix[part]] = [number, k]
            continue
        below = path[len(above)] if len(above) < len(path) else at
        node = part, {suffixes[_any_leaf(below)[1]][part]: below, suffix[part]: [number, k]}
        if above:
            above[-1][1][suffix[above[-1][0]]] = node
        else:
            top = node
    found, todo = [], [top]
    while todo:
        at = todo.pop()
        if type(at) is tuple:
            todo += [at[1][c] for c in sorted(at[1], reverse=True)]
        else:
            found.append(at[1:])
    return found


def _any_leaf(at: tuple | list) -> list:
    while type(at) is tuple:
        at = next(iter(at[1].values()))
    return at


def equal_windows(text: bytes, starts: np.ndarray, length: int) -> list[np.ndarray]:
    """Which of ``starts`` have the same ``length`` bytes after them, in the order of the suffix array; others are left out."""
    found = []
    for group in multikey_groups(np.frombuffer(text, "u1"), starts, min(SHALLOW, length // 8 * 8)):
        suffixes = [text[s : s + length] for s in starts[group].tolist()]
        found += [group[same] for same in trie_order(suffixes) if len(same) > 1]
    return found


def find_runs(texts: DataFrame, length: int, landmark: int) -> DataFrame:
    """The runs of windows of all ``body`` texts: ``text``, ``landmark``, ``whole``, ``start`` and ``windows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in _pieces(zip(*(c.to_pylist() for c in batch.columns), strict=True)):
                keys, bodies = zip(*some, strict=True)
                text, *rest = landmark_runs(list(bodies), length, landmark)
                yield pa.RecordBatch.from_arrays([np.array(keys)[text], rest[0], rest[1], rest[2].astype("i4"), rest[3].astype("i4")],
                                                 ["text", "landmark", "whole", "start", "windows"])

    return texts.select("text", "body").mapInArrow(run, RUN_SCHEMA)


def _pieces(rows: Iterable[tuple[int, bytes]], size: int = 1 << 20) -> Iterator[list[tuple[int, bytes]]]:
    """Rows together until their texts have ``size`` bytes."""
    some, held = [], 0
    for row in rows:
        some.append(row)
        held += len(row[1])
        if held >= size:
            yield some
            some, held = [], 0
    if some:
        yield some


def cut_edges(texts: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """``edges`` with their ``bytes`` and a number of their own, stored. A text that is there many times is cut once in each task."""
    by_text = stored(edges.groupBy("text").agg(F.collect_list(F.struct("landmark", "start", "windows", "crowded")).alias("edges")), "places-of-edges")
    schema = edges.sparkSession.createDataFrame([], EDGE_SCHEMA).schema
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            rows = []
            for text, body, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if text not in seen:
                    seen.add(text)
                    rows += [e | {"text": text, "bytes": body[e["start"] : e["start"] + e["windows"] + length - 1]} for e in found]
            yield pa.RecordBatch.from_pylist(rows, arrow)

    cut_out = texts.join(by_text, "text").select("text", "body", "edges").mapInArrow(cut, schema)
    return stored(cut_out.withColumn("edge", F.monotonically_increasing_id()), "edges-of-repeats")


def sort_edges(edges: DataFrame, length: int, tasks: int) -> DataFrame:
    """Windows of ``edges`` that stand elsewhere as well, each by itself: ``text``, ``start``, ``windows``."""

    def sort(table: pa.Table) -> pa.Table:
        table = table.group_by(["text", "start", "windows"]).aggregate([("bytes", "min")])
        text, start, windows = (table.column(c).to_numpy() for c in ("text", "start", "windows"))
        body = table.column("bytes_min").to_pylist()
        sizes = np.array([len(b) for b in body])
        edge = np.repeat(np.arange(len(body)), windows)
        inner = np.arange(len(edge)) - np.repeat(np.cumsum(windows) - windows, windows)
        same = equal_windows(b"".join(body), np.repeat(np.cumsum(sizes) - sizes, windows) + inner, length)
        found = np.concatenate([np.zeros(0, "int64"), *same])
        return pa.table({"text": text[edge[found]], "start": pa.array(start[edge[found]] + inner[found], "int32"), "windows": np.ones(len(found), "int32")})

    return edges.groupBy(F.pmod(F.xxhash64("landmark"), F.lit(tasks))).applyInArrow(sort, SPAN_SCHEMA)


def repeated_windows(texts: DataFrame, length: int, landmark: int, crowd: int) -> DataFrame:
    """Runs of windows that stand elsewhere as well: ``text``, ``start`` and ``windows``, stored.

    ``texts`` has each text's key as ``text`` and its bytes as ``body``. If over
    ``crowd`` different edges share a landmark, no task sorts them together.
    They are cut into shorter runs by longer landmarks, which fewer of them
    share. A landmark as long as a window leaves nothing to sort.
    """
    runs = find_runs(texts, length, landmark)
    shared = stored(runs.groupBy("landmark").agg(F.count("*").alias("n")).filter("n > 1").drop("n"), "shared-landmarks")
    runs = stored(runs.join(shared, "landmark", "left_semi"), "runs-with-shared-landmarks")
    kinds = stored(runs.groupBy("landmark", "whole").agg(F.count("*").alias("n"), F.min(F.struct("text", "start", "windows")).alias("one")), "kinds-of-runs")
    found = runs.join(kinds.filter("n > 1"), ["landmark", "whole"], "left_semi").select("text", "start", "windows")
    if landmark < length:
        several = stored(kinds.groupBy("landmark").agg(F.count("*").alias("kinds")).filter("kinds > 1"), "landmarks-of-edges")
        edges = kinds.join(several, "landmark").select("landmark", "one.*", (F.col("kinds") > crowd).alias("crowded"))
        edges = cut_edges(texts, edges, length)
        suffixes, crowded = edges.agg(F.coalesce(F.sum("windows"), F.lit(0)), F.coalesce(F.bool_or("crowded"), F.lit(False))).first()
        found = found.union(sort_edges(edges.filter("NOT crowded"), length, 1 + suffixes // TASK_SUFFIXES))
        if crowded:
            parts = edges.filter("crowded").dropDuplicates(["text", "start"])
            inner = repeated_windows(parts.select(F.col("edge").alias("text"), F.col("bytes").alias("body")), length, (landmark + length + 1) // 2, crowd)
            places = edges.select("edge", F.col("text").alias("whole_text"), F.col("start").alias("offset"))
            found = found.union(inner.join(places, inner["text"] == places["edge"]).select("whole_text", F.col("start") + F.col("offset"), "windows"))
    return stored(found.distinct(), "repeated-windows")


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, landmark: int = LANDMARK, crowd: int = CROWD,
) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts anywhere else in ``docs``.

    Texts are compared as UTF-8, and no string reaches from one text into the
    next. Returns a row for each row of ``docs``: ``doc_id``, ``n_bytes``, the
    removed ``spans`` (start and end in bytes, joined where they touch) and the
    ``kept`` bytes, which can end inside a character. Null texts are empty.
    """
    body = F.encode(F.coalesce(text_column, F.lit("")), "UTF-8")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), body.alias("body"))
    texts = texts.withColumn("text", F.xxhash64("body", F.length("body")))
    found = repeated_windows(texts.select("text", "body"), length, landmark, crowd)
    found = stored(found.groupBy("text").agg(F.collect_list(F.struct("start", "windows")).alias("found")), "windows-by-text")

    def remove(batch: pa.RecordBatch) -> Iterator[dict]:
        rows = []
        for doc_id, body, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            spans = join_spans(sorted((r["start"], r["start"] + r["windows"] + length - 1) for r in runs or ()))
            edges = [0, *(e for span in spans for e in span), len(body)]
            kept = b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((doc_id, len(body), [{"start": a, "end": b} for a, b in spans], kept))
        if rows:
            yield dict(zip(("doc_id", "n_bytes", "spans", "kept"), zip(*rows, strict=True), strict=True))

    joined = texts.join(found, "text", "left").select("doc_id", "body", "found")
    return map_batches(joined, remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def join_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with those that touch or overlap joined."""
    joined: list[tuple[int, int]] = []
    for start, end in spans:
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def repeat_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes or more that stand elsewhere too: sizes and a digest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(documents(spark, sf_dir)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
