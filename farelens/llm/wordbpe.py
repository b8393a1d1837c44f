"""Encode and decode text with a public word-level BPE vocabulary.

The words that are frequent in the corpus are compiled, with their ids, into a
minimal acyclic transducer. Words it lacks are merged pair by pair. Both give
the ids that the vocabulary's own library gives.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.lexicon import Lexicon, compile_lexicon
from farelens.llm.rows import documents, map_batches, most_frequent, stored, tokenizer_file

#: How the vocabulary splits lower-cased text into words, as its file states.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Control characters that Python takes for white space and Unicode doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")
SPACES = regex.compile(r"\p{White_Space}+")
LEXICON_WORDS = 50_000
#: Chunks of text, and words, kept with their ids in each worker; also distinct chunks counted before they are sent on.
CACHED_CHUNKS = 500_000
#: Longer words are merged with a queue, whose cost hardly depends on their length.
SHORT_WORD = 100


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or one from U+0100 on for the others."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class WordBpe:
    """The tokenizer of one vocabulary file's content, with or without a lexicon of frequent words."""

    def __init__(self, vocabulary: str, lexicon: bytes | None = None):
        loaded = json.loads(vocabulary)
        self.ids: dict[str, int] = loaded["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(loaded["model"]["merges"])}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.letters = byte_letters()
        self.lexicon = Lexicon(lexicon) if lexicon else None
        self.chunks: dict[str, bytes] = {}
        self.words_seen: dict[str, list[int]] = {}

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word: the adjacent pair of lowest rank merges first, the leftmost of equals."""
        parts = [self.letters[b] for b in word]
        parts[-1] += "</w>"
        if len(parts) > SHORT_WORD:
            return self._merge_queued(parts)
        none = len(self.ranks)
        rank = self.ranks.get
        ranked = [rank(pair, none) for pair in zip(parts, parts[1:])]
        while ranked and (lowest := min(ranked)) < none:
            at = ranked.index(lowest)
            parts[at] += parts.pop(at + 1)
            del ranked[at]
            if at < len(ranked):
                ranked[at] = rank((parts[at], parts[at + 1]), none)
            if at:
                ranked[at - 1] = rank((parts[at - 1], parts[at]), none)
        return [self.ids[p] for p in parts]

    def _merge_queued(self, parts: list[str | None]) -> list[int]:
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        ranks = self.ranks
        queue = [(ranks[p], i, p) for i, p in enumerate(zip(parts, parts[1:])) if p in ranks]
        heapq.heapify(queue)
        while queue:
            _, left, pair = heapq.heappop(queue)
            right = after[left]
            if right >= len(parts) or (parts[left], parts[right]) != pair:
                continue
            parts[left], parts[right] = pair[0] + pair[1], None
            after[left] = end = after[right]
            if end < len(parts):
                before[end] = left
                if (p := (parts[left], parts[end])) in ranks:
                    heapq.heappush(queue, (ranks[p], left, p))
            if (start := before[left]) >= 0 and (p := (parts[start], parts[left])) in ranks:
                heapq.heappush(queue, (ranks[p], start, p))
        return [self.ids[p] for p in parts if p is not None]

    @staticmethod
    def words(chunk: str) -> list[str]:
        """The words of text without white space, normalised and lower-cased letter by letter."""
        text = unicodedata.normalize("NFC", chunk)
        return WORD.findall("".join(map(str.lower, text)) if "Σ" in text else text.lower())

    def _encode_word(self, word: str) -> list[int]:
        letters = word.encode()
        ids = self.lexicon and self.lexicon.get(letters) or self.merge(letters)
        if len(self.words_seen) >= CACHED_CHUNKS:
            self.words_seen.clear()
        if len(word) <= 64:
            self.words_seen[word] = ids
        return ids

    def _encode_chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for word in self.words(chunk):
            ids += self.words_seen.get(word) or self._encode_word(word)
        found = np.array(ids, "<u4").tobytes()
        if len(self.chunks) >= CACHED_CHUNKS:
            self.chunks.clear()
        if len(chunk) <= 64:
            self.chunks[chunk] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, each as four little-endian bytes."""
        parts = self.split_special.split(text) if "<|" in text else [text]
        out = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            known = self.chunks.get
            out += [known(c) or self._encode_chunk(c) for c in split_chunks(part)]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids`` with a space between them, as the vocabulary's library joins them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def split_chunks(text: str) -> list[str]:
    """``text`` cut at its Unicode white space."""
    return [c for c in SPACES.split(text) if c] if SEPARATORS.search(text) else text.split()


def frequent_words(docs: DataFrame, text_column: str = "text", limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words over all texts, at most ``limit``; none that occurs once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words: Counter[str] = Counter()
            for chunk, n in chunks.items():
                for word in WordBpe.words(chunk):
                    words[word] += n
            chunks.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array(words.keys(), "string"), "n": pa.array(words.values(), "int64")})

        for batch in batches:
            for text in batch.column(0).to_pylist():
                chunks.update(split_chunks(text or ""))
                if len(chunks) >= CACHED_CHUNKS:
                    yield counted()
        yield counted()

    counts = docs.select(text_column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in most_frequent(stored(counts.filter("n > 1"), "word-counts"), limit).collect()]


_tokenizers: dict[tuple[int, int], WordBpe] = {}


def shared_tokenizer(vocabulary: str, lexicon: bytes) -> WordBpe:
    """The tokenizer, built once in each process."""
    key = hash(vocabulary), hash(lexicon)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordBpe(vocabulary, lexicon)
    return _tokenizers[key]


def encode_documents(docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text's token ids and the text decoded from them, one row for each row of ``docs``.

    Returns ``doc_id``, ``ids`` (four little-endian bytes each) and ``decoded``.
    A null text counts as empty, which has no ids and decodes to an empty text.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()
    merger = WordBpe(vocabulary)
    words = {w.encode(): merger.merge(w.encode()) for w in frequent_words(docs, text_column)}
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, compile_lexicon(words)))

    def encode(batch: pa.RecordBatch) -> Iterator[dict]:
        tokenizer = shared_tokenizer(*sent.value)
        for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            ids = [tokenizer.encode(t or "") for t in part.column(1).to_pylist()]
            yield {"doc_id": part.column(0), "ids": ids, "decoded": list(map(tokenizer.decode, ids))}

    return map_batches(docs.select(F.col(id_column).cast("long"), text_column), encode, "doc_id long, ids binary, decoded string")


def encoded_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    encoded = encode_documents(documents(spark, sf_dir), tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
