"""Score texts with a backoff language model trained on the documents themselves.

Words and runs of two and three words are counted over the whole corpus. Runs
are the arcs of an automaton. A state stands for the last words read; if it has
no arc for the next word, its failure arc leads to a shorter context at a
price. Any word can be part of a context, however rare it is.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from farelens.llm.rows import documents, in_fold, stored

#: Stands for the end of a text. Words hold no white space, so none equals it.
END = b"\n"
#: A run's 64-bit key is that of its beginning times this, plus the key of its last word.
KEY_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Runs are told apart by the upper bits of their key, so many more than it takes to number all tokens: one run in about 500,000
#: shares them with another, whatever the size of the corpus.
SPARE_BITS = 20
#: Words are told apart by the upper 48 bits of their hash for the same reason: of a billion words, about 2,000 pairs share them.
WORD_BITS = np.uint64(0xFFFFFFFFFFFF0000)
#: Weight of the next shorter context's probability beside the counts of runs of two and of three words.
PRIORS = (1000.0, 100.0)
#: Tokens that are counted and scored together.
BLOCK_TOKENS = 1_000_000
#: Blocks' worth of keys that are added up together.
RANGE_BLOCKS = 2
#: Words of a text that are read one after another; its stretches are read side by side.
STRETCH = 256
BLOCK_SCHEMA = "block long, doc_id array<long>, held_out array<boolean>, sizes array<long>, tokens binary, keys binary, n_tokens long, n_learned long"
COUNT_SCHEMA = "block long, part long, keys binary, n binary"
SUM_SCHEMA = "block long, part long, n binary, seen long, once long, twice long"


def text_words(text: str | None) -> list[bytes]:
    """The words of a text with A to Z lower-cased, then its end."""
    return [*(text or "").encode().lower().split(), END]


def pack(numbers: np.ndarray) -> bytes:
    """Numbers with the lowest bytes of all first: they compress better by themselves."""
    return zlib.compress(numbers.view("u1").reshape(-1, numbers.itemsize).T.tobytes(), 1)


def unpack(packed: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), "u1").reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0]


def encode_blocks(docs: DataFrame, id_column: str, text_column: str, held_out: Column) -> DataFrame:
    """Blocks of documents, a row each: the texts as word numbers, and the 64-bit key of each number's word; stored."""
    schema = docs.sparkSession.createDataFrame([], BLOCK_SCHEMA).schema
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks = TaskContext.get().partitionId() << 24, count()

        def block() -> pa.RecordBatch:
            sizes = [len(t) for t in tokens]
            keys = np.frombuffer(b"".join(blake2b(w, digest_size=8).digest() for w in numbers), "<u8") & WORD_BITS
            row = (part + next(blocks), ids, held, sizes, pack(np.concatenate(tokens)), pack(keys), sum(sizes),
                   sum(n for n, h in zip(sizes, held, strict=True) if not h))
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, arrow, strict=True)], schema=arrow)

        def fresh() -> tuple[defaultdict[bytes, int], list, list, list[np.ndarray], int]:
            return defaultdict(count().__next__), [], [], [], 0

        numbers, ids, held, tokens, size = fresh()
        for batch in batches:
            for doc_id, text, out in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids.append(doc_id)
                held.append(out)
                tokens.append(np.fromiter(map(numbers.__getitem__, text_words(text)), "<i4"))
                size += len(tokens[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    numbers, ids, held, tokens, size = fresh()
        if size:
            yield block()

    chosen = docs.select(F.col(id_column).cast("long"), text_column, held_out)
    return stored(chosen.mapInArrow(encode, schema), "encoded-documents")


def word_runs(keys: np.ndarray, end: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the runs of two and of three words that end at each word of some texts, and where those of three end.

    ``end`` is the key of ``END``. A text starts after an END, and no run
    reaches over one.
    """
    before = np.append(end, keys[:-1])
    two = before * KEY_STEP + keys
    inner = np.flatnonzero(before != end)
    return two, two[inner - 1] * KEY_STEP + keys[inner], inner


def run_mask(tokens: int) -> np.uint64:
    """The bits of a key that tell runs apart in a corpus of so many tokens."""
    return np.uint64((1 << 64) - (1 << max(0, 64 - SPARE_BITS - tokens.bit_length())))


class TextBlock:
    """The texts of a block as one row of words."""

    def __init__(self, row: dict, mask: np.uint64):
        self.mask = mask
        self.tokens, self.keys, self.sizes = unpack(row["tokens"], "<i4"), unpack(row["keys"], "<u8"), np.array(row["sizes"])
        self.learned = np.repeat(~np.array(row["held_out"], bool), self.sizes)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The keys of the distinct words in order, the place of each word among them, and whether it is learned from."""
        found, at = np.unique(self.keys, return_inverse=True)
        return found, at[self.tokens], self.learned

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for all runs of two words, then those of three."""
        keys = self.keys ^ (self.keys >> np.uint64(29))  # fills the lowest bits, which WORD_BITS leaves empty
        two, three, self.inner = word_runs(keys[self.tokens], keys[self.tokens[-1]])
        keys = np.concatenate([two, three]) & self.mask
        del two, three
        found, at = np.unique(keys, return_inverse=True)
        return found, at, np.concatenate([self.learned, self.learned[self.inner]])


def corpus_counts(blocks: DataFrame, kind: str, parts: int, mask: np.uint64) -> DataFrame:
    """How often the corpus has each of the ``words`` or ``runs`` of each block, in the order of their keys.

    The keys are cut into ``parts`` ranges. Each is added up by itself over all
    blocks, so no task needs all keys. One row of each range also tells how many
    keys were ``seen`` at all, ``once`` and ``twice``.
    """
    bounds = np.array([(k << 64) // parts for k in range(1, parts)], "uint64")
    schema = blocks.sparkSession.createDataFrame([], COUNT_SCHEMA).schema
    arrow = to_arrow_schema(schema)

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            found, at, learned = getattr(TextBlock(row, mask), kind)()
            n = np.bincount(at, learned, len(found)).astype("int64")
            cuts = np.searchsorted(found, bounds)
            keys = [pack(np.diff(k, prepend=np.uint64(0))) for k in np.split(found, cuts)]
            columns = [row["block"]] * parts, range(parts), keys, [pack(x) for x in np.split(n, cuts)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    def add_up(counted: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k, "<u8"), dtype="uint64") for k in counted.column("keys").to_pylist()]
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(at, np.concatenate([unpack(x, "<i8") for x in counted.column("n").to_pylist()])).astype("int64")
        sums = np.split(n[at], np.cumsum([len(k) for k in keys])[:-1])
        rest = [0] * (len(sums) - 1)
        return pa.table({
            "block": counted.column("block"), "part": counted.column("part"), "n": pa.array(map(pack, sums), "binary"),
            **{name: pa.array([int(x.sum()), *rest], "int64") for name, x in (("seen", n > 0), ("once", n == 1), ("twice", n == 2))}})

    return blocks.select("block", "held_out", "sizes", "tokens", "keys").mapInArrow(count_keys, schema).groupBy("part").applyInArrow(add_up, SUM_SCHEMA)


class Automaton:
    """The states and arcs of the model for the runs of words that some texts hold.

    State 0 knows none of the words before. Then comes a state for each word
    and one for each run of two, which know the words read last. An arc reads a
    word: it has the word's log-probability and leads to the longest context
    that the corpus knows. If a state has no arc for a word, its failure arc
    leads to the state that knows one word less, at the price of the share that
    shorter contexts have. All probabilities in a state add up to 1.

    ``word`` and ``pair`` number the word and the run of two at each place of
    the texts, the last of which is an END; ``triple`` the runs of three at the
    places ``inner``. ``n_words`` and ``n_runs`` are their counts in the corpus,
    ``single`` the probability of each word without context.
    """

    def __init__(self, word: np.ndarray, n_words: np.ndarray, single: np.ndarray,
                 pair: np.ndarray, triple: np.ndarray, inner: np.ndarray, n_runs: np.ndarray):
        self.words, pairs, self.start = len(n_words), 1 + len(n_words), 1 + word[-1]

        def places(runs: np.ndarray, at: np.ndarray) -> np.ndarray:
            """One place of each of the ``runs`` that the corpus has."""
            place = np.full(len(n_runs), -1)
            place[runs] = at
            return place[(place >= 0) & (n_runs > 0)]

        def after_one(at: np.ndarray) -> np.ndarray:
            return (n_runs[pair[at]] + PRIORS[0] * single[word[at]]) / (n_words[word[at - 1]] + PRIORS[0])

        two, third = places(pair, np.arange(len(pair))), np.full(len(word), -1)
        third[inner] = triple
        three = places(triple, inner)
        after_two = (n_runs[third[three]] + PRIORS[1] * after_one(three)) / (n_runs[pair[three - 1]] + PRIORS[1])
        arcs = np.concatenate([np.arange(self.words), (1 + word[two - 1]) * self.words + word[two], (pairs + pair[three - 1]) * self.words + word[three]])
        order = np.argsort(arcs)
        self.arcs = np.append(arcs[order], np.iinfo("int64").max)
        self.scores = np.log10(np.concatenate([single, after_one(two), after_two]))[order]
        self.targets = np.concatenate([np.where(n_words > 0, 1 + np.arange(self.words), 0), pairs + pair[two], pairs + pair[three]])[order]
        self.failures = np.zeros(pairs + len(n_runs), "int64")
        self.failures[pairs + pair] = 1 + word
        self.prices = np.log10(np.concatenate([[1.0], PRIORS[0] / (n_words + PRIORS[0]), PRIORS[1] / (n_runs + PRIORS[1])]))

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read a word in each of some states: its log-probability and the state after it."""
        state, score, waiting = state.copy(), np.zeros(len(state)), np.arange(len(state))
        while len(waiting):
            wanted = state[waiting] * self.words + word[waiting]
            arc = np.searchsorted(self.arcs, wanted)
            found = self.arcs[arc] == wanted
            score[waiting[found]] += self.scores[arc[found]]
            state[waiting[found]] = self.targets[arc[found]]
            waiting = waiting[~found]
            score[waiting] += self.prices[state[waiting]]
            state[waiting] = self.failures[state[waiting]]
        return score, state

    def read(self, word: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The log-probability of each word of texts with these ``sizes``, read from left to right.

        Long texts are read in stretches. No state knows more than two words,
        so a later stretch finds its state by reading the two before it.
        """
        stretches = -(-sizes // STRETCH)
        number = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        begin = np.repeat(np.cumsum(sizes) - sizes, stretches) + number * STRETCH
        length = np.minimum(STRETCH, np.repeat(np.cumsum(sizes), stretches) - begin)
        state, later = np.where(number == 0, self.start, 0), np.flatnonzero(number)
        for back in (2, 1):
            _, state[later] = self.step(state[later], word[begin[later] - back])
        scores = np.empty(len(word))
        for k in range(length.max(initial=0)):
            live = np.flatnonzero(length > k)
            scores[begin[live] + k], state[live] = self.step(state[live], word[begin[live] + k])
        return scores


def score_documents(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text with a model that learns from those that aren't ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` with the end of the text,
    ``n_known`` tokens that training texts have, ``train_tokens``,
    ``base_score`` (add-one word counts) and ``score`` (the backoff model), both
    as log10. A null text has its end only. If all texts are held out, nothing
    is known and both scores are 0.

    Runs of words are counted over the whole corpus. Each block of texts then
    gets the counts of the runs that it holds, so the model grows with the
    corpus and no task needs all of it.
    """
    blocks = encode_blocks(docs, id_column, text_column, held_out)
    size, total = blocks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_learned"), F.lit(0))).first()
    parts, mask = 1 + size // (RANGE_BLOCKS * BLOCK_TOKENS), run_mask(size)
    words = stored(corpus_counts(blocks, "words", parts, mask), "word-counts")
    distinct, once, twice = words.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("seen", "once", "twice"))).first()
    discount = min(0.9, max(0.1, once / (once + 2 * twice))) if once else 0.5
    unseen = discount * distinct / total if total else 1.0  # words never seen share what the discount takes

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        block, counts = TextBlock(row, mask), counts.sort_by("part").to_pylist()
        seen, n_runs = (np.concatenate([unpack(c["n"], "<i8") for c in counts if c["kind"] == kind]) for kind in ("words", "runs"))
        (_, word, _), (_, run, _) = block.words(), block.runs()
        single = np.where(seen > 0, (seen - discount) / max(total, 1), unseen)
        automaton = Automaton(word, seen, single, run[: len(word)], run[len(word) :], block.inner, n_runs)
        starts = np.cumsum(block.sizes) - block.sizes
        sums = [np.add.reduceat(x, starts) for x in (
            (seen > 0).astype("int64")[word], np.log10((seen + 1) / (total + distinct + 1))[word], automaton.read(word, block.sizes))]
        return pa.table({
            "doc_id": pa.array(row["doc_id"], "int64"), "held_out": pa.array(row["held_out"], "bool"), "n_tokens": block.sizes, "n_known": sums[0],
            "train_tokens": np.full(len(starts), total, "int64"), "base_score": sums[1], "score": sums[2]})

    counts = words.withColumn("kind", F.lit("words")).union(corpus_counts(blocks, "runs", parts, mask).withColumn("kind", F.lit("runs")))
    return blocks.groupBy("block").cogroup(counts.select("block", "part", "kind", "n").groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; one in seven is held out of the training."""
    return score_documents(documents(spark, sf_dir), in_fold("doc_id", 7, 2).alias("held_out"))
