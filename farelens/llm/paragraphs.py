"""Fingerprints that tell how many paragraphs differ between two versions of a text.

A fingerprint is an invertible Bloom lookup table: each paragraph's digest is
added to three cells, which hold a count, the sum of the digests and the sum of
a check value. Subtracting two tables removes what both texts share. Cells that
then hold one digest are peeled off, which frees others, until all digests that
differ are known. If peeling gets stuck, it starts again with a larger table.
Everything here is built from SQL functions, so rows never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells in each third of the table that serves as the fingerprint.
WIDTH = 4
#: A line without a sentence end is cut after this many characters, and the opening of a text after its first few.
PIECE_CHARACTERS = 96
OPENING_CHARACTERS = 48
#: Digests that one of the larger tables is made for at least.
SHARE = 6
RETRIES = 5
ROUNDS = 12
DIGEST_BITS = (1 << 40) - 1
CHECK_BITS = (1 << 20) - 1

ZERO = "named_struct('n', 0L, 'key', 0L, 'sum', 0L)"


def _let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is worked out once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _placed(digests: str, width: str, salt: int) -> str:
    """Digests (``n`` times ``key``) with their check value and their cell in each third of the table."""
    cells = ", ".join(f"'c{k}', {k} * {width} + pmod(xxhash64(e.key, {salt}, {k}), {width})" for k in range(3))
    return f"transform({digests}, e -> named_struct('n', e.n, 'key', e.key, 'check', xxhash64(e.key, {salt}) & {CHECK_BITS}L, {cells}))"


def _table(digests: str, width: str, salt: int) -> str:
    more = "named_struct('n', s.n + e.n, 'key', s.key + e.n * e.key, 'sum', s.sum + e.n * e.check)"
    thirds = (f"transform(sequence({k} * {width}, {k + 1} * {width} - 1), i -> aggregate(placed, {ZERO}, (s, e) -> IF(e.c{k} = i, {more}, s)))"
              for k in range(3))
    return _let("placed", _placed(digests, width, salt), f"concat({', '.join(thirds)})")


def _peeled(table: str, width: str, salt: int) -> str:
    """How many digests a table of differences holds, or null if peeling gets stuck."""
    alone = (f"IF(c.n = 0, false, c.key % c.n = 0 AND c.sum = c.n * (xxhash64(c.key div c.n, {salt}) & {CHECK_BITS}L))")
    found = f"array_distinct(transform(filter(s.cells, c -> {alone}), c -> named_struct('n', c.n, 'key', c.key div c.n)))"
    less = "named_struct('n', s.n - e.n, 'key', s.key - e.n * e.key, 'sum', s.sum - e.n * e.check)"
    rest = f"transform(t.cells, (c, i) -> aggregate(placed, c, (s, e) -> IF(e.c0 = i OR e.c1 = i OR e.c2 = i, {less}, s)))"
    total = "t.found + aggregate(placed, 0L, (m, e) -> m + abs(e.n))"
    ended = "named_struct('cells', t.cells, 'found', t.found, 'ended', true)"
    step = _let("t", "s", _let("placed", _placed(found, width, salt),
                               f"IF(size(placed) = 0, {ended}, named_struct('cells', {rest}, 'found', {total}, 'ended', false))"))
    empty = "forall(s.cells, c -> c.n = 0 AND c.key = 0 AND c.sum = 0)"
    return (f"aggregate(sequence(1, {ROUNDS}), named_struct('cells', {table}, 'found', 0L, 'ended', false), "
            f"(s, k) -> IF(s.ended, s, {step}), s -> IF({empty}, s.found, NULL))")


def paragraph_digests(text: Column | str) -> Column:
    """A 40-bit digest of each sentence, so that other line breaks don't matter; a null text counts as empty.

    The end of a line ends a sentence. Longer ones are cut after every ``PIECE_CHARACTERS``, the first one already after
    ``OPENING_CHARACTERS``, so that short texts and texts without punctuation share digests with their edited versions.
    """
    cuts = rf"\n|(?<=[.!?]) |(?<=\A(?:(?![.!?] ).){{{OPENING_CHARACTERS}}})|(?<=\G.{{{PIECE_CHARACTERS}}})"
    pieces = F.split(F.coalesce(text, F.lit("")), cuts, -1)
    return F.transform(pieces, lambda x: F.xxhash64(x).bitwiseAND(F.lit(DIGEST_BITS)))


def paragraph_table(digests: str) -> Column:
    """The fingerprint's cells, from the name of a column of digests."""
    return F.expr(_table(f"transform({digests}, x -> named_struct('n', 1L, 'key', x))", f"{WIDTH}L", 0))


def fingerprint_text(table: Column | str) -> Column:
    """A fingerprint's cells in hexadecimal: count, sum and check of each."""
    return F.array_join(F.transform(table, lambda c: F.concat_ws("-", F.hex(c["n"]), F.hex(c["key"]), F.hex(c["sum"]))), ".")


def likeness(digests: tuple[str, str], tables: tuple[str, str]) -> Column:
    """The share of paragraphs that two texts have in common, from the names of their digest and table columns.

    0 if no paragraph is shared, 1 if all are; a repeated paragraph counts each
    time. The fingerprints' own tables are tried first. Larger ones are made
    for parts of the digests, and each retry doubles their size. If the last
    one is stuck too, the digests of its part are counted one by one.
    """
    one, other = digests
    minus = "zip_with({}, {}, (a, b) -> named_struct('n', a.n - b.n, 'key', a.key - b.key, 'sum', a.sum - b.sum))".format(*tables)
    signed = f"concat(transform({one}, x -> named_struct('n', 1L, 'key', x)), transform({other}, x -> named_struct('n', -1L, 'key', x)))"
    total = f"(size({one}) + size({other}))"
    tries = ", ".join(
        _let("width", f"different div 2 * {1 << k}L + 3", _peeled(_table("part", "width", k + 1), "width", k + 1)) for k in range(RETRIES))
    # A paragraph that is repeated many times, such as an empty line, takes no more cells than any other.
    tried = _let("different", "size(array_distinct(transform(part, x -> x.key)))", f"coalesce({tries}, {{}})")
    balance = "aggregate(part, 0L, (n, x) -> IF(x.key = k, n + x.n, n))"
    counted = f"aggregate(array_distinct(transform(part, x -> x.key)), 0L, (m, k) -> m + abs({balance}))"
    parts = f"CAST(ceil({total} / greatest({SHARE}, sqrt({total}) / 4)) AS BIGINT)"
    retried = _let("parts", parts, _let("signed", signed, (
        "aggregate(sequence(0L, parts - 1), 0L, (sofar, p) -> sofar + "
        + _let("part", "filter(signed, x -> x.key % parts = p)", tried.format(counted)) + ")")))
    differ = f"coalesce({_peeled(minus, f'{WIDTH}L', 0)}, {retried})"
    return F.expr(_let("differ", differ, f"({total} - differ) / CAST({total} + differ AS DOUBLE)"))


def compare_versions(texts: DataFrame, text_column: str, others: dict[str, str]) -> DataFrame:
    """Compare the text in ``text_column`` of each row with the texts in other columns.

    ``others`` names the column of likeness for each of them. Text columns are replaced by their fingerprints, which get the
    name of the text and ``_fingerprint``; all other columns are kept. A null text counts as empty.
    """
    columns = [text_column, *others]
    kept = [F.col(f"`{c}`") for c in texts.columns if c not in columns]
    done = texts.select(*kept, *(paragraph_digests(F.col(c)).alias(f"{c}_digests") for c in columns))
    done = done.select("*", *(paragraph_table(f"{c}_digests").alias(f"{c}_table") for c in columns))
    return done.select(
        *kept, *(fingerprint_text(f"{c}_table").alias(f"{c}_fingerprint") for c in columns),
        *(likeness((f"{text_column}_digests", f"{c}_digests"), (f"{text_column}_table", f"{c}_table")).alias(name) for c, name in others.items()))
