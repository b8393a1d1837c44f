"""Repeat removal, importance resampling and ranked search against brute force, on rows made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelens.llm import importance, repeats, search


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))


def _documents(seed, n=60):
    """Short texts with ties, repeated rows, nulls, repeated and null ids, and one long text."""
    rng = random.Random(seed)
    words = ["Ärger", "the", "The", "fox7", "of", "и", "zebra", "ab-cd", "night's", "rare"]
    texts = [" ".join(rng.choices(words, weights=[1, 9, 5, 2, 8, 1, 1, 2, 1, 1], k=rng.randrange(1, 60))) for _ in range(n)]
    rows = [(k % (n - 5), t) for k, t in enumerate(texts)]
    return [*rows, *rows[:4], (None, texts[0]), (None, None), (901, None), (902, ""), (903, " .,! "), (904, "word " * 5000)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"score": F.lit("clash"), "rank": F.lit(1.5), "text_id": F.lit(0)})


def _removed(rows, length):
    """Per text: removed spans and what is left, by comparing all windows."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    windows = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    found = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if windows[t[k : k + length]] > 1:
                gone[k : k + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(int), [0]])))
        found.append((i, len(t), tuple(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)), bytes(np.frombuffer(t, "u1")[~gone])))
    return Counter(found)


@pytest.mark.parametrize(("length", "landmark", "crowd"), [(24, 12, 1000), (40, 16, 1), (9, 8, 1000)])
def test_repeats_are_removed_exactly(spark, length, landmark, crowd):
    rng = random.Random(length)
    passage = "".join(rng.choices("abcdé fgh", k=90))
    rows = [(k, "".join(rng.choices("abcdé fgh", k=rng.randrange(80))) + passage[rng.randrange(40) : 40 + rng.randrange(50)] + "xyz"[k % 3] * (k % 60))
            for k in range(40)]
    rows += [*rows[:3], (7, None), (None, "short"), (None, passage), (50, "ab " * 70)]
    got = repeats.remove_repeats(_frame(spark, rows), length=length, landmark=landmark, crowd=crowd)
    got = Counter((r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in got.collect())
    assert got == _removed(rows, length)


def test_repeats_of_no_texts(spark):
    assert repeats.remove_repeats(_frame(spark, [(1, "a")]).limit(0)).count() == 0


def test_suffixes_are_sorted(spark):
    rng = random.Random(2)
    for length in (8, 17, 40):
        text = bytes(rng.choices(b"ab", k=150)) * 2 + bytes(50)
        starts = np.arange(0, 250)
        groups = repeats.equal_windows(text, starts, length)
        same = defaultdict(list)
        for k in starts.tolist():
            same[text[k : k + length]].append(k)
        assert [sorted(g.tolist()) for g in groups] == [same[w] for w in sorted(same) if len(same[w]) > 1]


@pytest.mark.parametrize("run_words", [1, 2])
def test_resampling_equals_plain_ranking(spark, run_words):
    rows, target, buckets, seed = _documents(1), ["the zebra", None, "rare fox7 rare", "the zebra"], 50, 9

    def features(text):
        words = _words(text)
        return [crc32(" ".join(words[k : k + n]).encode()) % buckets for n in range(1, run_words + 1) for k in range(len(words) - n + 1)]

    source, wanted = Counter(b for _, t in rows for b in features(t)), Counter(b for t in target for b in features(t))
    n_source, n_wanted = sum(source.values()) + buckets, sum(wanted.values()) + buckets
    scored = []
    for i, text in rows:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * n_source / ((source[b] + 1) * n_wanted))) for b in features(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((len(_words(text)) >= 5, i, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    eligible = sorted((r for r in scored if r[0]), key=lambda r: (-r[4], r[1] is None, r[1] or 0))
    drawn = 30 * len(eligible) // 100
    ranks = Counter((r[4], k + 1 if k < drawn else None) for k, r in enumerate(eligible)) + Counter((r[4], None) for r in scored if not r[0])
    got = importance.resample(_frame(spark, rows), spark.createDataFrame([(t,) for t in target], "text string"),
                              run_words=run_words, buckets=buckets, least_words=5, percent=30, seed=seed).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter(r[1:] for r in scored)
    assert Counter((r.score, r["rank"]) for r in got) == ranks


def test_resampling_without_documents_or_target(spark):
    docs, none = _frame(spark, [(1, "a b c")]), spark.createDataFrame([], "text string")
    assert importance.resample(docs.limit(0), docs).count() == 0
    assert [r["rank"] for r in importance.resample(docs, none, least_words=1, percent=100).collect()] == [1]


@pytest.mark.parametrize("best", [3, 50])
def test_search_equals_scoring_all_documents(spark, monkeypatch, best):
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", 16)
    rows, items = _documents(3), [(1, "the rare fox7"), (2, None), (3, "unseen"), (None, "The the OF"), (1, "zebra и"), (5, "of of")]
    counts = [(i, Counter(_words(t))) for i, t in rows]
    texts, words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    frequency = Counter(w for _, c in counts for w in c)
    want = Counter()
    for item, text in items:
        scores = []
        for i, c in counts:
            damped = 50 + 50 * c.total() * texts // words
            scores.append((i, sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * frequency[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * damped))
                                  for w in {*_words(text)} & {*c})))
        ranked = sorted((r for r in scores if r[1] > 0), key=lambda r: (-r[1], r[0] is None, r[0] or 0))
        want += Counter((item, k + 1, *r) for k, r in enumerate(ranked[:best]))
    got = search.rank_documents(_frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"), best=best)
    assert Counter(map(tuple, got.collect())) == want


def test_search_without_documents_or_items(spark):
    docs, items = _frame(spark, [(1, "a b c")]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0
