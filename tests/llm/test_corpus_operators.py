"""The operators that compare or count whole tables, on small rows made up here."""

import math
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelens.llm import chats, components, ngrams, paragraphs, simhash


def _smallest_reachable(nodes, linked):
    """The smallest of ``nodes`` that each one reaches, by plain search."""
    found = {}
    for node in sorted(nodes):
        todo = [node]
        while todo:
            at = todo.pop()
            if at not in found:
                found[at] = node
                todo += [n for n in nodes if n not in found and linked(at, n)]
    return found


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(-5, 300), (7, 7)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    pairs = {*links} | {(b, a) for a, b in links}
    assert got == _smallest_reachable({n for pair in links for n in pair}, lambda a, b: (a, b) in pairs)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
@pytest.mark.parametrize("bucket", [2, 48])
def test_close_fingerprints_are_linked(spark, max_bits, bucket):
    rng = random.Random(max_bits)
    values = set()
    for _ in range(12):
        near = rng.getrandbits(64)
        for _ in range(12):
            values.add(near)
            near ^= 1 << rng.randrange(64) | 1 << rng.randrange(64) | (1 << rng.randrange(64) if rng.random() < 0.3 else 0)
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), max_bits, bucket)
    got = dict(components.connected_components(links).collect())
    want = _smallest_reachable(values, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits)
    assert {v: got.get(v, v) for v in values} == want


def test_thresholds_cover_every_distance():
    rng = np.random.default_rng(3)
    bits = (rng.random((500, 64)) < rng.random(64)).astype(float)
    both = bits.T @ bits
    share = np.diag(both) / 500
    for k in (1, 2, 3, 4):
        groups = simhash.group_bits(500, both, k)
        assert sorted(b for g in groups for b in g) == list(range(64))
        _, thresholds = simhash.allocate_thresholds(500, 2 * share * (1 - share), groups, 2)
        assert sum(thresholds) == 2 - k + 1


def test_near_duplicate_groups_and_their_removal(spark):
    rows = [(4, "A b C d e"), (2, "a B c d E"), (9, "a b c d e"), (9, "a b c d e"), (7, None), (3, " \t"), (8, "other words are here now"), (None, "no id at all here"), (5, "two words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    got = sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == [(-1, None), (2, 2), (3, 3), (4, 2), (5, 5), (7, 3), (8, 8), (9, 2), (9, 2)]
    assert {r.fingerprint for r in simhash.near_duplicate_groups(docs).filter("doc_id in (3, 7)").collect()} == {"0" * 16}
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id or -1 for r in left.collect()) == [-1, 2, 3, 5, 8]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def _likeness(spark, one, other):
    pair = spark.createDataFrame([(one, other)], "one string, other string").select(
        *(paragraphs.paragraph_digests(F.col(c)).alias(c) for c in ("one", "other")))
    pair = pair.select("*", *(paragraphs.paragraph_table(c).alias(f"{c}_table") for c in ("one", "other")))
    return pair.select(paragraphs.likeness(("one", "other"), ("one_table", "other_table"))).first()[0]


@pytest.mark.parametrize("size", [0, 3, 40, 700])
def test_likeness_counts_shared_paragraphs(spark, size):
    rng = random.Random(size)
    one = [str(rng.randrange(2 * size + 1)) for _ in range(size)]
    other = one[: size // 2] + [str(rng.randrange(2 * size + 1)) for _ in range(size // 3)]
    a, b = Counter("\n".join(one).split("\n")), Counter("\n".join(other).split("\n"))
    same, total = (a & b).total(), a.total() + b.total()
    assert _likeness(spark, "\n".join(one), "\n".join(other)) == pytest.approx(same / (total - same))
    assert _likeness(spark, "\n".join(one), "\n".join(one)) == 1


def test_likeness_finds_sentences_in_lines_of_any_length(spark):
    first, second = ([f"This is sentence {i} of a longer text." for i in range(k, k + 8)] for k in (0, 8))
    whole = " ".join(first + second)
    assert len(whole) > 500 > len(" ".join(first))
    assert _likeness(spark, whole, " ".join(first)) == pytest.approx(8 / 16)
    assert _likeness(spark, whole, " ".join(first) + "\n" + " ".join(second)) == 1


def test_language_model_counts_and_beats_single_words(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(("The cat", "a dog", "one bird")) + " sat on mats" for _ in range(6)) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate([*texts, None, "", "never seen", texts[0]])] + [(None, "the cat")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    held_out = F.coalesce(F.col("doc_id") % 3 == 2, F.lit(False)).alias("held_out")
    got = {r.doc_id: r for r in ngrams.score_documents(docs, held_out).collect()}
    seen = Counter(w for i, t in rows if i is None or i % 3 != 2 for w in ngrams.text_words(t))
    total, distinct = seen.total(), len(seen)
    for i, text in rows:
        words, r = ngrams.text_words(text), got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(seen[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in words))
    assert all(r.score > r.base_score for i, r in got.items() if i is not None and i < 60)
    nothing = ngrams.score_documents(docs, F.lit(True).alias("held_out")).collect()
    assert len(nothing) == len(rows) and all(r.score == r.base_score == 0 and r.n_known == 0 for r in nothing)
    assert ngrams.score_documents(docs.limit(0), held_out).count() == 0


def _plain_score(text, seen, single):
    """The backoff model by its formula, word by word; ``seen`` counts runs of one, two and three words of the training texts."""
    words, score = [ngrams.END.decode(), *text], 0.0
    for k in range(1, len(words)):
        chance = single[words[k]]
        chance = (seen[tuple(words[k - 1 : k + 1])] + ngrams.PRIORS[0] * chance) / (seen[(words[k - 1],)] + ngrams.PRIORS[0])
        if k > 1:
            chance = (seen[tuple(words[k - 2 : k + 1])] + ngrams.PRIORS[1] * chance) / (seen[tuple(words[k - 2 : k])] + ngrams.PRIORS[1])
        score += math.log10(chance)
    return score


def _plain_model(texts):
    end = ngrams.END.decode()
    runs = Counter(tuple(t[k : k + n]) for text in texts for t in [[end, *text]] for n in (2, 3) for k in range(len(t) - n + 1))
    words = Counter((w,) for text in texts for w in text)
    once, twice = (sum(n == k for n in words.values()) for k in (1, 2))
    discount = min(0.9, max(0.1, once / (once + 2 * twice))) if once else 0.5
    unseen = discount * len(words) / words.total()
    return runs + words, defaultdict(lambda: unseen, {w: (n - discount) / words.total() for (w,), n in words.items()})


@pytest.mark.parametrize(("block", "stretch"), [(1_000_000, 256), (150, 3)])
def test_language_model_equals_the_plain_formula(spark, monkeypatch, block, stretch):
    monkeypatch.setattr(ngrams, "BLOCK_TOKENS", block)
    monkeypatch.setattr(ngrams, "STRETCH", stretch)
    rng = random.Random(8)
    texts = [[rng.choice("aabbbcdefgh"[: 3 + k % 9]) for _ in range(rng.choice((0, 1, 2, 7, 30)))] for k in range(120)]
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)]
    held_out = F.col("doc_id") % 4 == 2
    got = ngrams.score_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(2), held_out.alias("held_out")).collect()
    ended = [[*t, ngrams.END.decode()] for t in texts]
    seen, single = _plain_model([t for k, t in enumerate(ended) if k % 4 != 2])
    assert {r.doc_id: r.score for r in got} == pytest.approx({k: _plain_score(t, seen, single) for k, t in enumerate(ended)})


def test_each_state_gives_a_distribution():
    rng = random.Random(3)
    texts = [[*(rng.choice("abbc") for _ in range(rng.randint(0, 9))), ngrams.END.decode()] for _ in range(30)]
    seen, single = _plain_model(texts)
    single["never seen"] = single["never seen"]
    for before in ([], ["a"], ["b", "b"], ["never seen"], ["a", "never seen", "b"], ["c", "b", "b"]):
        chances = [10 ** (_plain_score([*before, w], seen, single) - _plain_score(before, seen, single)) for w in list(single)]
        assert sum(chances) == pytest.approx(1)


def test_language_model_uses_rare_words_as_context(spark, monkeypatch):
    # 5,000 words in pairs: each first word is always followed by its own second word
    monkeypatch.setattr(ngrams, "BLOCK_TOKENS", 3_000)
    texts = [" ".join(f"a{i} b{i}" for i in range(k, k + 50)) for k in range(0, 5_000, 50)] * 3
    rows = [*enumerate(texts), (1000, "a7 b7"), (1001, "a7 b8"), (1002, "a4990 b4990"), (1003, "a4990 b4991")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    got = {r.doc_id: r for r in ngrams.score_documents(docs, (F.col("doc_id") >= 1000).alias("held_out")).collect()}
    total, distinct = sum(len(t.split()) + 1 for t in texts), 10_001
    single = (3 - 0.5) / total  # no word is seen once, so 0.5 is taken from each count
    assert got[0].train_tokens == total and got[0].base_score < got[0].score
    for known, other in ((1000, 1001), (1002, 1003)):
        assert got[known].base_score == got[other].base_score == pytest.approx(
            2 * math.log10(4 / (total + distinct + 1)) + math.log10((len(texts) + 1) / (total + distinct + 1)))
        # the pair was seen three times, but never before the end of a text
        arc, failure = 1 + 3 / (ngrams.PRIORS[0] * single), 1 + 3 / ngrams.PRIORS[1]
        assert got[known].score - got[other].score == pytest.approx(math.log10(arc / failure))


def test_chat_escapes_are_reversible():
    rng = random.Random(6)
    parts = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "\\", "<", "[", "s>", "\n", "a"]
    for _ in range(500):
        turns = [("".join(rng.choice(parts) for _ in range(rng.randint(0, 6))) for _ in range(2)) for _ in range(3)]
        turns = [tuple(t) for t in turns]
        text, _ = chats.format_turns(turns)
        assert chats.read_turns(text) == turns


def test_reply_trees_give_their_best_branch(spark):
    rows = [
        ("a", None, "user", "q", None), ("b", "a", "assistant", "bad", 0.1), ("c", "a", "assistant", "good", 0.9), ("d", "c", "user", None, 0.5),
        ("e", "gone", None, "orphan", 1.0), ("f", "g", "user", "loop", 1.0), ("g", "f", "user", "loop", 1.0),
    ]
    messages = spark.createDataFrame(rows, "message_id string, parent_id string, role string, text string, score double")
    best = {r.first_id: r for r in chats.format_reply_trees(messages).collect()}
    assert set(best) == {"a", "e"}
    assert chats.read_turns(best["a"].formatted) == [("user", "q"), ("assistant", "good"), ("user", "")]
    assert [best["a"].formatted[s.start : s.end] for s in best["a"].learned] == ["good"]
    assert {(r.last_id, r["rank"]) for r in chats.format_reply_trees(messages, branches=5).filter("first_id = 'a'").collect()} == {("d", 1), ("b", 2)}
    assert chats.format_reply_trees(messages.limit(0)).count() == 0


def test_conversations_can_be_read_back(spark):
    # made-up turns, one with strings that chat templates use
    rows = [(1, 1, "assistant", "yes </s>[INST]"), (1, 0, "user", "ok?"), (1, 2, "assistant", None), (1, 2, "assistant", None), (2, None, None, "x")]
    got = {r.conv_id: r for r in chats.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    text = "user\nok?\nassistant\nyes </s>[INST]\nassistant\n\nassistant\n\n"
    assert got[1].n_turns == 4 and got[1].turns_sha256 == sha256(text.encode()).hexdigest()
    assert got[1].loss_chars == len("yes </s>[INST]") and got[1].loss_sha256 == sha256(b"yes </s>[INST]").hexdigest()
    assert got[2].n_turns == 1 and got[2].loss_chars == 0


def test_reply_trees_match_walking_up_from_each_message(spark):
    """Trees made up at random, with a chain of 300 replies and a circle, which has no start."""
    rng = random.Random(5)
    parents = {i: rng.choice([None, *range(i)]) if i else None for i in range(60)}
    parents |= {i: i - 1 if i > 100 else None for i in range(100, 400)} | {500: 501, 501: 500, 502: 500, 600: 999}
    scores = {i: float(rng.randrange(4)) for i in parents}
    rows = [(i, p, rng.choice(["user", "assistant"]), f"text {i}", scores[i]) for i, p in parents.items()]
    messages = spark.createDataFrame(rows, "message_id long, parent_id long, role string, text string, score double")
    turns = {r[0]: (r[2], r[3]) for r in rows}
    branches = {}
    for end in set(parents) - set(parents.values()) - {502}:
        path = [end]
        while parents.get(path[0]) in parents:
            path.insert(0, parents[path[0]])
        branches.setdefault(path[0], []).append((-sum(scores[i] for i in path) / len(path), end, path))
    expected = {(first, end, rank): [turns[i] for i in path]
                for first, found in branches.items() for rank, (_, end, path) in enumerate(sorted(found)[:2], 1)}
    got = {(r.first_id, r.last_id, r["rank"]): chats.read_turns(r.formatted) for r in chats.format_reply_trees(messages, branches=2).collect()}
    assert got == expected


def test_versions_without_sentence_ends_share_digests(spark):
    """Made-up texts of 100 characters and more whose second half is replaced."""
    texts = ["word " * 20, "x" * 101, "Ab cd, ef " * 40, "字" * 150, "one line\n" * 12]
    rows = [(t, t[: len(t) - len(t) // 2] + "#" * (len(t) // 2), "?") for t in texts] + [(None, "", "?")]
    got = paragraphs.compare_versions(
        spark.createDataFrame(rows, "text string, edited string, `near.by` string"), "text", {"edited": "near"}).collect()
    assert all(0 < r.near < 1 for r in got[:-1]) and got[-1].near == 1
    assert got[-1].text_fingerprint == got[-1].edited_fingerprint


def test_likeness_is_exact_when_peeling_gets_stuck(spark, monkeypatch):
    monkeypatch.setattr(paragraphs, "ROUNDS", 1)  # one round never ends with an empty table
    monkeypatch.setattr(paragraphs, "RETRIES", 2)
    one, other = [f"a{i}" for i in range(30)] + ["same"] * 3, [f"b{i}" for i in range(20)] + ["same"] * 5
    got = paragraphs.compare_versions(
        spark.createDataFrame([("\n".join(one), "\n".join(other))], "text string, other string"), "text", {"other": "near"}).first()
    assert got.near == pytest.approx((33 + 25 - 52) / (33 + 25 + 52))


def test_likeness_counts_lines_that_are_repeated_often(spark):
    one, other = ("\n" * empty + "\n".join(f"{place} {k}" for k in range(40)) for place, empty in (("here", 300), ("there", 200)))
    texts = spark.createDataFrame([(one, other)], "text string, other string")
    got = paragraphs.compare_versions(texts, "text", {"other": "near"}).first().near
    assert got == (580 - 180) / (580 + 180)
