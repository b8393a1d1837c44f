"""Tell the language of a text by the pieces its words can be built from.

Each language has a probability for each piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, which a
forward pass over its letters adds up. The probabilities come from expectation
maximisation on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.rows import documents, in_fold, map_batches, tokenizer_file

#: Labelled documents sampled for each language.
TRAINING_DOCUMENTS = 500
ROUNDS = 4
#: Words up to this length are summed up many at a time; longer ones alone and in logarithms, since their probabilities get too small.
SHORT_WORD = 40
WORDS_AT_ONCE = 20_000
CACHED_WORDS = 400_000
UNKNOWN = "und"

LETTERS = re.compile(r"[^\W\d_]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def letter_words(text: str | None) -> list[str]:
    """Runs of letters, lower-cased."""
    return LETTERS.findall((text or "").lower())


def public_pieces(model_file: str) -> list[str]:
    """The vocabulary's pieces of lower-case letters; a word's start is marked with ▁."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if p.lower() == p and p.removeprefix("▁").isalpha()})


class PieceModel:
    """Piece probabilities of each language, and the sums over segmentations that follow from them.

    ``chances`` has a row for each piece and a last one for a letter that no
    piece covers, and a column for each language.
    """

    def __init__(self, pieces: list[str], languages: list[str], chances: np.ndarray | None = None):
        self.languages = languages
        codes = [self._codes([p]) for p in pieces]
        hashes = np.array([self._prefixes(c)[0, -1] for c in codes], "u8")
        order = np.argsort(hashes)
        self.hashes, self.rows = hashes[order], order
        self.pieces = pieces
        self.longest = max((len(p.removeprefix("▁")) for p in pieces), default=1)
        if chances is None:
            chances = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))
        self.chances = chances

    @staticmethod
    def _codes(words: list[str]) -> np.ndarray:
        """Code points of equally long words."""
        return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype("u8")

    @staticmethod
    def _prefixes(codes: np.ndarray) -> np.ndarray:
        """Hash of each prefix, the empty one included."""
        found = np.zeros((len(codes), codes.shape[1] + 1), "u8")
        for i in range(codes.shape[1]):
            found[:, i + 1] = found[:, i] * _BASE + codes[:, i] + np.uint64(1)
        return found

    def arcs(self, words: list[str]) -> tuple[int, list[tuple[int, int, np.ndarray]]]:
        """Positions, and (from, to, piece of each word) for all pieces; equally long words, each led by ▁."""
        prefixes = self._prefixes(self._codes(words))
        last, found = prefixes.shape[1] - 1, []
        powers = np.cumprod(np.array([1] + [_BASE] * (self.longest + 1), "u8"))
        for start in range(last):
            start_letter = 0 if start else 1  # the mark counts as no letter
            for end in range(start + 1 + start_letter, min(last, start + self.longest + start_letter) + 1):
                wanted = prefixes[:, end] - prefixes[:, start] * powers[end - start]
                at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
                hit = self.hashes[at] == wanted
                alone = end - start == 1 + start_letter
                if alone or hit.any():
                    found.append((start, end, np.where(hit, self.rows[at], len(self.pieces) if alone else -1)))
        return last, found

    def _forward(self, words: list[str]) -> tuple[int, list, np.ndarray]:
        last, arcs = self.arcs(words)
        chances = np.vstack([self.chances, np.zeros(len(self.languages))])  # row -1: no such piece
        sums = np.zeros((last + 1, len(words), len(self.languages)))
        sums[0] = 1
        for start, end, piece in arcs:  # in the order of their starts, so each start is complete
            sums[end] += sums[start] * chances[piece]
        return last, arcs, sums

    def _long_forward(self, word: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For one word led by ▁: pieces by end and length, and logarithms of their chances and of the sums up to each end.

        The sums start with a row of minus infinity for each length, so that every end has as many starts.
        """
        prefixes, last, widest = self._prefixes(self._codes([word]))[0], len(word), self.longest + 1
        powers = np.cumprod(np.array([1] + [_BASE] * widest, "u8"))
        pieces = np.full((last + 1, widest), -1, "int32")
        for size in range(1, min(last, widest) + 1):
            wanted = prefixes[size:] - prefixes[:-size] * powers[size]
            at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
            pieces[size:, size - 1] = np.where(self.hashes[at] == wanted, self.rows[at], -1)
        letters = pieces[2:, 0]
        letters[letters < 0] = len(self.pieces)
        pieces[2, 0] = -1  # the mark is no letter of its own
        if pieces[2, 1] < 0:
            pieces[2, 1] = len(self.pieces)
        with np.errstate(divide="ignore"):
            logs = np.log(np.vstack([self.chances, np.zeros(len(self.languages))]))
        sums = np.full((last + 1 + widest, len(self.languages)), -np.inf)
        sums[widest] = 0
        for end in range(2, last + 1):
            ways = sums[end : end + widest][::-1] + logs[pieces[end]]
            top = ways.max(0)
            sums[end + widest] = top + np.log(np.exp(ways - top).sum(0))
        return pieces, logs, sums

    def _expect_long(self, word: str, seen: np.ndarray, expected: np.ndarray) -> None:
        """Add to ``expected`` how often each piece is used in ``seen`` occurrences of a long word."""
        pieces, logs, sums = self._long_forward(word)
        widest, rest = pieces.shape[1], np.zeros_like(sums)
        rest[-1] = seen
        for end in range(len(word), 1, -1):
            used = rest[end + widest] * np.exp(sums[end : end + widest][::-1] + logs[pieces[end]] - sums[end + widest])
            rest[end : end + widest][::-1] += used
            np.add.at(expected, pieces[end], used)  # where there is no piece, nothing is used

    def scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        found = np.zeros((len(words), len(self.languages)))
        groups: dict[int, list[int]] = defaultdict(list)
        for i, word in enumerate(words):
            if len(word) > SHORT_WORD:
                found[i] = self._long_forward("▁" + word)[2][-1]
            else:
                groups[len(word)].append(i)
        for group in groups.values():
            for rows in (group[at : at + WORDS_AT_ONCE] for at in range(0, len(group), WORDS_AT_ONCE)):
                found[rows] = np.log(self._forward(["▁" + words[i] for i in rows])[2][-1])
        return found

    def improved(self, counts: list[tuple[list[str], np.ndarray]]) -> PieceModel:
        """One round of expectation maximisation on groups of equally long words with their counts by language."""
        expected = np.full_like(self.chances, 0.01)
        for words, seen in counts:
            if len(words[0]) > SHORT_WORD + 1:
                for word, n in zip(words, seen, strict=True):
                    self._expect_long(word, n, expected)
                continue
            last, arcs, sums = self._forward(words)
            chances = np.vstack([self.chances, np.zeros(len(self.languages))])
            rest = np.zeros_like(sums)
            rest[last] = seen / sums[last]
            for start, end, piece in reversed(arcs):
                rest[start] += rest[end] * chances[piece]
            for start, end, piece in arcs:
                used = sums[start] * chances[piece] * rest[end]
                for k in range(len(self.languages)):
                    expected[:, k] += np.bincount(piece[piece >= 0], used[piece >= 0, k], len(expected))
        return PieceModel(self.pieces, self.languages, expected / expected.sum(0))


def train_languages(labelled: DataFrame, model_file: str, language_column: str = "lang", text_column: str = "text",
                    id_column: str = "doc_id") -> PieceModel:
    """Learn from about ``TRAINING_DOCUMENTS`` documents of each language.

    The sample is drawn by a hash of the id, at a rate that follows the
    number of documents in the language. Rows without a label are left out.
    """
    labelled = labelled.filter(F.col(language_column).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(language_column).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return PieceModel(public_pieces(model_file), [])
    rate = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, TRAINING_DOCUMENTS / sizes[lang]))))
    drawn = F.pmod(F.xxhash64(id_column, F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    sample = labelled.filter(drawn < rate[F.col(language_column)]).select(language_column, text_column)

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        words: Counter[tuple[str, str]] = Counter()
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words.update((lang, w) for w in letter_words(text))
        if words:
            langs, found = zip(*words, strict=True)
            yield {"lang": langs, "word": found, "n": list(words.values())}

    counted = map_batches(sample, count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    seen: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for lang, word, n in sorted(counted.collect()):
        seen["▁" + word][languages.index(lang)] = n
    groups: dict[int, list[str]] = defaultdict(list)
    for word in seen:
        groups[len(word)].append(word)
    parts = (words[at : at + WORDS_AT_ONCE] for words in groups.values() for at in range(0, len(words), WORDS_AT_ONCE))
    counts = [(words, np.array([seen[w] for w in words])) for words in parts]
    model = PieceModel(public_pieces(model_file), languages)
    for _ in range(ROUNDS):
        model = model.improved(counts)
    return model


class TextScorer:
    """Scores whole texts and remembers the scores of their words."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.row_of: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text, and its share of the probability; ``und`` and 0 without letters."""
        words = [letter_words(t) for t in texts]
        new = list({w for ws in words for w in ws}.difference(self.row_of))
        if len(self.row_of) + len(new) > CACHED_WORDS:
            self.row_of.clear()
            new, self.scores = list({w for ws in words for w in ws}), self.scores[:0]
        if new:
            self.row_of.update(zip(new, range(len(self.scores), len(self.scores) + len(new)), strict=True))
            self.scores = np.vstack([self.scores, self.model.scores(new)])
        langs, shares = [], []
        for text, ws in zip(texts, words, strict=True):
            if not ws or not self.model.languages or not any(map(str.isalpha, text or "")):
                langs.append(UNKNOWN)
                shares.append(0.0)
                continue
            total = self.scores[np.fromiter(map(self.row_of.__getitem__, ws), "int64", len(ws))].sum(0)
            share = np.exp(total - total.max())
            langs.append(self.model.languages[int(total.argmax())])
            shares.append(float(share.max() / share.sum()))
        return langs, shares


_scorers: dict[int, TextScorer] = {}


def identify_languages(docs: DataFrame, model: PieceModel, text_column: str = "text") -> DataFrame:
    """``docs`` with its columns in the struct ``document``, beside ``lang_pred`` and ``score``."""
    sent = docs.sparkSession.sparkContext.broadcast((model.pieces, model.languages, model.chances))
    key = hash((tuple(model.languages), model.chances.tobytes()))
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), F.col(text_column).alias("text"))

    def predict(batch: pa.RecordBatch) -> Iterator[dict]:
        if key not in _scorers:
            _scorers.clear()
            _scorers[key] = TextScorer(PieceModel(*sent.value))
        for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
            langs, shares = _scorers[key].predict(part.column(1).to_pylist())
            yield {"document": part.column(0), "lang_pred": langs, "score": shares}

    return map_batches(whole, predict, f"document {whole.schema['document'].dataType.simpleString()}, lang_pred string, score double")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = documents(spark, sf_dir)
    model = train_languages(docs.filter(~in_fold("doc_id", 4, 2)), tokenizer_file("piece_bpe_32k.model"))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("document.doc_id", "lang_pred", "score").select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
