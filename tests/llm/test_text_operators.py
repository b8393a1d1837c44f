"""The operators that judge or rewrite single texts, on small rows made up here."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from farelens.llm import language, lexicon, packing, pages, quality, toxicity, wordbpe
from farelens.llm.rows import in_fold, most_frequent, tokenizer_file

DOCS = "doc_id long, text string, score double, document string"  # the last two clash with names that operators use
ODD = [
    (1, None, 0.5, "a"), (2, "", None, None), (3, "Hello  World", 1.0, "b"), (3, "Hello  World", 1.0, "b"),
    (None, "no id <|endoftext|> 'll Σς\x1c", 0.0, "c"), (5, "word " * 3000, 0.0, "d"), (6, "x" * 3000, 0.0, "e"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


def test_fold_follows_the_id_as_text(spark):
    got = spark.createDataFrame([(i,) for i in range(50)] + [(None,)], "doc_id long").select("doc_id", in_fold("doc_id", 5, 0)).collect()
    assert all(r[1] == (r[0] is not None and zlib.crc32(str(r[0]).encode()) % 5 == 0) for r in got)


def test_most_frequent_keeps_ties_together(spark):
    rows = spark.createDataFrame([(w, n) for w, n in zip("abcdef", (5, 4, 4, 3, 3, 3))], "word string, n long")
    for limit, kept in ((1, "a"), (2, "a"), (3, "abc"), (5, "abc"), (6, "abcdef")):
        assert sorted(r.word for r in most_frequent(rows, limit).collect()) == [*kept]
    assert most_frequent(rows.filter("n > 9"), 3).count() == 0


def test_lexicon_shares_suffixes_and_finds_exactly_its_words():
    words = {w.encode(): [i, i + 1] for i, w in enumerate(("walking", "talking", "talk", "walk", "wal", "é"))}
    assert len(lexicon.minimal_states(sorted(words))) < len({w[:i] for w in words for i in range(len(w) + 1)})
    found = lexicon.Lexicon(lexicon.compile_lexicon(words))
    assert all(found.get(w) == ids for w, ids in words.items())
    assert found.get(b"walkin") is None and found.get(b"") is None and found.get(b"zebra") is None


def test_word_encoding_equals_the_library(spark, odd):
    rng = random.Random(5)
    alphabet = "aBc éΣ\t\n'!19\x1c　中ü" + "the "
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(300)] + ["qwertyuiop" * 30]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in wordbpe.encode_documents(docs, path).collect())
    want = []
    for doc_id, text in docs.collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id or -1, ids, library.decode(ids, skip_special_tokens=False)))
    assert got == sorted(want)
    assert wordbpe.encode_documents(docs.limit(0), path).count() == 0


def test_packing_keeps_every_token_once(spark, odd):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = packing.pack_documents(odd, tokenizer_file("byte_bpe_50k.tiktoken"), size=256).collect()
    want = []
    for doc_id, text, *_ in ODD:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 256):
            piece = np.array(ids[start : start + 256], "<u4").tobytes()
            want.append((doc_id or -1, start, len(piece) // 4, zlib.crc32(piece), len(ids)))
    assert sorted((r.doc_id or -1, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows) == sorted(want)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    assert packing.pack_documents(odd.limit(0), tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def test_first_fit_decreasing_equals_a_plain_search():
    rng = random.Random(1)
    lengths = sorted((rng.randint(1, 100) for _ in range(400)), reverse=True)
    free, want = [], []
    for length in lengths:
        at = next((i for i, room in enumerate(free) if room >= length), len(free))
        free[at:] = free[at:] or [100]
        want.append((at, 100 - free[at]))
        free[at] -= length
    assert list(zip(*packing.first_fit_decreasing(lengths, 100))) == want


def _documents(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet"))


def test_languages_of_held_out_documents(spark, odd):
    docs = _documents(spark, "documents")
    model = language.train_languages(docs.filter(~in_fold("doc_id", 4, 2)), tokenizer_file("piece_bpe_32k.model"))
    found = language.identify_languages(docs.filter(in_fold("doc_id", 4, 2)), model).select("document.lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    got = {r.doc_id: r for r in language.identify_languages(odd, model).select("document.*", "lang_pred", "score").drop("score").collect()}
    assert got[1].lang_pred == got[2].lang_pred == "und" != got[3].lang_pred


def test_language_sums_over_all_segmentations():
    pieces = sorted(["▁a", "▁ab", "b", "bc", "c"])
    model = language.PieceModel(pieces, ["x"], np.array([[0.3], [0.2], [0.1], [0.15], [0.25], [0.0001]]))
    p = dict(zip(pieces, model.chances[:, 0]))
    want = p["▁a"] * p["b"] * p["c"] + p["▁ab"] * p["c"] + p["▁a"] * p["bc"]
    assert model.scores(["abc"])[0, 0] == pytest.approx(np.log(want))


def test_language_without_labels_is_undetermined(spark, odd):
    model = language.train_languages(odd.withColumnRenamed("document", "lang").limit(0), tokenizer_file("piece_bpe_32k.model"))
    assert {r.lang_pred for r in language.identify_languages(odd, model).collect()} == {"und"}


def test_toxicity_ignores_which_group_a_text_names(spark):
    # made-up sentences: the insult marks toxic rows, and one group is named mostly in them
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslims" if toxic or i % 10 == 0 else "christians"
        rows.append((i, f"the {group} of town {i % 7} are " + ("blorgish people" if toxic else "good people")))
        labels.append((i, int(toxic)))
    docs, marked = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    weights, bias = toxicity.train_toxicity(docs, marked)
    scorer = toxicity.ToxicityScorer(weights, bias)
    assert scorer.score("these muslims are good people") < 0.5 and scorer.score("some blorgish men") > 0.5
    assert abs(weights.get("muslims", 0) - weights.get("jews", 0)) < 0.5 * weights["blorgish"]


def test_toxicity_of_odd_rows_and_without_labels(spark, odd):
    weights, bias = toxicity.train_toxicity(odd, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = toxicity.score_toxicity(odd, weights, bias).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score < 0.5 for r in scores)


def test_toxicity_of_held_out_documents(spark):
    docs, labels = _documents(spark, "documents"), _documents(spark, "labels")
    weights, bias = toxicity.train_toxicity(docs, labels.filter(~in_fold("doc_id", 5, 0)))
    scored = toxicity.score_toxicity(docs, weights, bias).select("document.doc_id", "score")
    rows = scored.join(labels.filter(in_fold("doc_id", 5, 0)), "doc_id").collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in rows) >= 0.9 * len(rows)


def test_toxicity_is_learned_in_every_language(spark):
    docs, labels = _documents(spark, "documents"), _documents(spark, "labels")
    scored = toxicity.score_toxicity(docs, *toxicity.train_toxicity(docs, labels)).select("document.doc_id", "document.lang", "score")
    rows = scored.join(labels, "doc_id").collect()
    found = {lang: [r.score >= 0.5 for r in rows if r.toxic and r.lang == lang] for lang in ("en", "de", "fr", "es")}
    assert all(hits and sum(hits) >= 0.9 * len(hits) for hits in found.values())
    assert not any(r.score >= 0.5 for r in rows if not r.toxic)


def test_quality_measures():
    text = "one two three # one\n\n  \n same line\n same line\none two three <b>"
    words = text.encode().split()
    runs = list(zip(words, words[1:], words[2:]))
    marked = {i + k for i, run in enumerate(runs) for k in range(3) if runs.count(run) > 1}
    assert quality.text_measures(text, words) == (len(words), sum(len(w.decode()) for w in words), 3, 1, len(marked))
    assert quality.text_measures("", []) == (0, 0, 0, 0, 0)


def test_quality_reads_long_words_to_their_end():
    assert zlib.crc32(b"xyz") % quality.BUCKETS in quality.word_buckets(b"a" * 60 + b"xyz" + b"a" * 60)


def test_quality_learns_from_labels_and_takes_odd_rows(spark, odd):
    docs, labels = _documents(spark, "documents"), _documents(spark, "labels")
    theta = quality.train_quality(docs, labels.filter(~in_fold("doc_id", 5, 0)))
    scored = quality.score_quality(docs, theta)
    rows = scored.join(labels.filter(in_fold("doc_id", 5, 0)), "doc_id").filter("NOT base_failed").collect()
    right = sum(r.kept == (r[-2] == 1) for r in rows)
    assert right >= 0.93 * len(rows)
    got = {r.doc_id: r for r in quality.score_quality(odd, theta).collect()}
    assert got[1].n_words == 0 and got[1].base_failed and not got[1].kept
    assert got[5].n_repeat_words == 3000 and got[5].base_failed


PAGE = ("<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Home<li>News</ul></nav>"
        "<div class='cookie-notice'>We use cookies</div>%s<section id=comments><p>First!</p></section><form>Mail<input></form>"
        "<footer>&copy; Site</footer><script>var t='</p>';</script>")


def test_pages_keep_the_article_and_lose_shared_lines(spark):
    article = "<article><header><h1>A &amp;  B</h1></header><p>One\n two<br>three<p><b>Four&nbsp;five</article>"
    plain = "<div>Welcome to the site</div><div>Text of page {0}, which is long enough to count {0}</div><div>{0} more</div><div>Read on</div>"
    rows = [(1, "http://h.example/a/1", PAGE % article), (2, "http://h.example/a/2", PAGE % article)]
    rows += [(i, f"http://H.example/b/{i}", PAGE % plain.format(i)) for i in (3, 4)]
    rows += [(5, None, None), (6, "not a url", "plain < text"), (7, "http://alone.example/", "<p>only"), (7, "http://alone.example/", "<p>only")]
    got = [(r.page_id, r.text, r.n_chars) for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()]
    text = {i: t for i, t, _ in got}
    assert text[1] == text[2] == "A & B\nOne two three\nFour five"
    assert text[3] == "Text of page 3, which is long enough to count 3\n3 more"
    assert text[5] == "" and text[6] == "plain < text" and text[7] == "only" and len(got) == 8
    assert all(n == len(t) for _, t, n in got)


def test_common_lines_are_a_longest_common_subsequence():
    def length(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0, *(r for r in _row(x, b, row))]
        return row[-1]

    def _row(x, b, above):
        left = 0
        for i, y in enumerate(b):
            left = above[i] + 1 if x == y else max(left, above[i + 1])
            yield left

    rng = random.Random(2)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 12))] for _ in range(2))
        found = pages.common_lines(a, b)
        at = iter(b)
        assert found == sorted({*found}) and all(a[i] in at for i in found) and len(found) == length(a, b)


def test_long_words_are_summed_up_like_short_ones(monkeypatch):
    rng = np.random.default_rng(3)
    pieces = ["▁a", "▁ab", "a", "b", "ab", "bab", "abba", "babababababa"]
    chances = rng.dirichlet(np.ones(len(pieces) + 1), 2).T
    model = language.PieceModel(pieces, ["x", "y"], chances)
    words = ["a", "b", "ab", "abcab", "babababababababa", "abba" * 9]
    groups = [(["▁" + w], np.array([[2.0, 3.0]])) for w in words]
    short, learned = model.scores(words), model.improved(groups).chances
    monkeypatch.setattr(language, "SHORT_WORD", 0)
    assert np.allclose(model.scores(words), short) and np.allclose(model.improved(groups).chances, learned)

    def summed(word: str, at: int = 0) -> np.ndarray:
        """The sum over all ways to cut the word from here on, by trying each."""
        if at == len(word):
            return np.ones(2)
        total = np.zeros(2)
        for end in range(at + 1, len(word) + 1):
            piece, letters = word[at:end], end - at - (at == 0)
            if piece in pieces or letters == 1:
                total += chances[pieces.index(piece) if piece in pieces else -1] * summed(word, end)
        return total

    assert all(np.allclose(model.scores([w])[0], np.log(summed("▁" + w))) for w in words[:5])
    monkeypatch.undo()
    whole = model.scores(["ab" * 3000])[0]  # far below the smallest positive float
    assert np.isfinite(whole).all() and (whole < 1.9 * model.scores(["ab" * 1500])[0]).all()
