"""Feature vectors as blocks of many rows, kept as a few columns.

Most features are flags: 1 in some rows, 0 in all others. A row has few of
them set, so a block holds their numbers, the first of each row in one array,
the second in the next. Counting over whole arrays is many times faster than
over single rows, and Spark keeps a block as a few binary columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa

BLOCK_SCHEMA = "size int, places binary, others binary, other_values binary, labels binary"
#: A block ends with the batch in which it reaches one of these numbers.
BLOCK_ROWS = 250_000
BLOCK_ENTRIES = 4_000_000


def entry_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of every non-zero entry of a batch."""
    places, entries = batch.column("places"), batch.column("entries").flatten().to_numpy()
    row = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy())
    set_ = np.flatnonzero(entries)
    return row[set_], places.flatten().to_numpy()[set_], entries[set_]


def place_type(size: int) -> str:
    return "int16" if size < 2**15 else "int32"


class EntryBlock:
    """One block. ``places`` has the flags set in each row (-1: none), ``others`` the features with other values than 0 and 1."""

    def __init__(self, size: int, stored: dict[str, bytes]):
        self.labels = np.frombuffer(stored["labels"], "float64")
        self.places = np.frombuffer(stored["places"], place_type(size)).reshape(-1, len(self.labels))
        self.others = np.frombuffer(stored["others"], "int32")
        self.other_values = np.frombuffer(stored["other_values"], "float64").reshape(-1, len(self.labels))
        self.ranges = [(int(column.min()), int(column.max())) for column in self.places]

    def reordered(self, order: np.ndarray) -> EntryBlock:
        """The block with its rows in another order."""
        other = copy(self)
        other.labels, other.places, other.other_values = self.labels[order], self.places[:, order], self.other_values[:, order]
        return other

    def has_flag(self, feature: int) -> np.ndarray:
        """Whether the flag ``feature`` is set in each row."""
        found = np.zeros(len(self.labels), bool)
        for column, (first, last) in zip(self.places, self.ranges, strict=True):
            if first <= feature <= last:
                found |= column == feature
        return found

    def values_of(self, feature: int) -> np.ndarray:
        """The value of ``feature`` in each row."""
        k = int(np.searchsorted(self.others, feature))
        found = k < len(self.others) and self.others[k] == feature
        return self.other_values[k] if found else self.has_flag(feature).astype("float64")


def apart(n: int, strips: int = 64) -> np.ndarray:
    """An order of ``n`` rows that takes one from each strip in turn, so that sorted rows don't stand side by side."""
    order = np.arange(-(-n // strips) * strips).reshape(strips, -1).T.ravel()
    return order[order < n]


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of about ``BLOCK_ROWS``."""
    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
        if n >= BLOCK_ROWS:
            yield pa.concat_batches(held)
            held, n = [], 0
    if held:
        yield pa.concat_batches(held)


def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``size``, ``places``, ``entries`` and ``label`` as rows of ``BLOCK_SCHEMA``, in the same order."""
    held, n, entries = [], 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        row, feature, value = entry_arrays(batch)
        held.append((row + n, feature, value, batch.column("label").to_numpy()))
        n, entries, size = n + batch.num_rows, entries + len(row), batch.column("size")[0].as_py()
        if n >= BLOCK_ROWS or entries >= BLOCK_ENTRIES:
            yield _entries_block(size, held)
            held, n, entries = [], 0, 0
    if held:
        yield _entries_block(size, held)


def _entries_block(size: int, held: list[tuple]) -> pa.RecordBatch:
    row, feature, value, labels = (np.concatenate(parts) for parts in zip(*held, strict=True))
    others = np.unique(feature[value != 1])
    other_values = np.zeros((len(others), len(labels)))
    is_other = np.isin(feature, others)
    other_values[np.searchsorted(others, feature[is_other]), row[is_other]] = value[is_other]
    row, feature = row[~is_other], feature[~is_other]
    counts = np.bincount(row, minlength=len(labels))
    places = np.full((counts.max(), len(labels)), -1, place_type(size))
    places[np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts), row] = feature
    return stored_block(size, places, others, other_values, labels)


def stored_block(size: int, places: np.ndarray, others: np.ndarray, other_values: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    columns = {"places": places.astype(place_type(size), copy=False), "others": np.asarray(others, "int32"), "other_values": other_values,
               "labels": labels.astype("float64", copy=False)}
    return pa.RecordBatch.from_pydict({"size": pa.array([size], "int32")} | {c: pa.array([a.tobytes()], "binary") for c, a in columns.items()})


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[EntryBlock]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield EntryBlock(batch.column("size")[k].as_py(), {c: batch.column(c)[k].as_buffer() for c in batch.schema.names if c != "size"})
