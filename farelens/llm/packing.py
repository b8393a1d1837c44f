"""Pack tokenized documents into fixed-length training sequences.

First-fit decreasing puts the longest pieces first, each into the first
sequence with room for it. A tournament tree over the free room finds that
sequence in logarithmic time. Pieces are dealt at random into groups of
bounded size, and each group is packed by itself.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.rows import documents, map_batches, stored, tokenizer_file

#: How the byte-level vocabulary splits text before merging, as published with it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
SEQUENCE_TOKENS = 1024
GROUP_PIECES = 20_000
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"

_encodings: dict[int, tiktoken.Encoding] = {}


def byte_encoding(rank_lines: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once in each process."""
    key = zlib.crc32(rank_lines)
    if key not in _encodings:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        _encodings[key] = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT
        )
    return _encodings[key]


def token_pieces(
    docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text",
    size: int = SEQUENCE_TOKENS, end_id: int = 0,
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut it every ``size`` tokens.

    A null text counts as empty and gives one piece that holds ``end_id`` only.
    """
    with open(rank_file, "rb") as f:
        rank_lines = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        encoding = byte_encoding(rank_lines.value)
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
            for start in range(0, len(ids), size):
                piece = ids[start : start + size]
                rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
        if rows:
            yield dict(zip(("doc_id", "start", "length", "ids_crc32", "doc_tokens"), zip(*rows, strict=True), strict=True))

    return map_batches(docs.select(F.col(id_column).cast("long"), text_column), cut, PIECE_SCHEMA)


def first_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item; ``lengths`` fall from first to last and none exceeds ``capacity``."""
    leaves = 1 << max(1, (len(lengths) - 1).bit_length())
    free = [capacity] * (2 * leaves)  # the most room in any bin below each node
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < length:
                node += 1
        bins.append(node - leaves)
        offsets.append(capacity - free[node])
        free[node] -= length
        while node > 1:
            node //= 2
            room = max(free[2 * node], free[2 * node + 1])
            if free[node] == room:
                break
            free[node] = room
    return bins, offsets


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES, seed: int = 7
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece of ``pieces``.

    ``pieces`` is read twice, first to count it, so pass a stored table. The
    number of groups follows the count, so that no group outgrows a task.
    """
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        bins, offsets = first_fit_decreasing(group["length"].tolist(), capacity)
        first = int(group["pack_group"].iloc[0]) << 32
        return group.drop(columns="pack_group").assign(sequence_id=np.array(bins, "int64") + first, offset=offsets)

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", F.lit(seed)), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(pack, PIECE_SCHEMA + ", sequence_id long, offset long")


def pack_documents(
    docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text",
    size: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """One row for each piece of each document, with its place in a sequence of at most ``size`` tokens.

    Every token lies in exactly one piece, also those of repeated rows and of
    rows without an id. An empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, rank_file, id_column, text_column, size), "token-pieces")
    return pack_pieces(pieces, size)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, packed into sequences of 1,024 tokens."""
    return pack_documents(documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.tiktoken"))
