"""Column expressions for message payloads: UTF-8 text and JSON records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.schema import CORRUPT_COLUMN


_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
#: Forms of a record that say the same as a proper one: what to find, and what it becomes.
REPAIRS = (
    (r"(?s)^\s*\[\s*(\{.*\})\s*\]\s*$", "$1"),  # an array around the object
    (rf'("(?:id|duration|days_left|price)"\s*:\s*)"({_NUMBER})"', "$1$2"),  # a number in quotes
    (r'("(?:id|days_left)"\s*:\s*-?(?:0|[1-9][0-9]*))\.0+(?=\s*[,}])', "$1"),  # a whole number with zeros after the point
)


def repaired_text(text: Column) -> Column:
    """JSON text of a fare record with ``REPAIRS`` applied. A quote inside a string is escaped, so no string's content changes."""
    for pattern, repaired in REPAIRS:
        text = F.regexp_replace(text, pattern, repaired)
    return text


def bytes_to_text(value: Column) -> Column:
    """Payload bytes as UTF-8 text; each invalid byte becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def text_to_bytes(text: Column) -> Column:
    """Text as UTF-8 bytes."""
    return F.encode(text, "UTF-8")


def record_to_json(columns: list[str]) -> Column:
    """One JSON object keyed by column name; nulls are written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def json_to_record(text: Column, schema: T.StructType) -> Column:
    """Parse JSON text against ``schema`` permissively.

    The result struct carries ``_corrupt_record``: set when the text is not one
    object or a value has the wrong JSON type (that field alone is null).
    Keys are case-sensitive, extra keys are ignored, missing keys are null.
    Text fields are parsed as variants first, because the parser would take any
    JSON value as text.
    """
    text_fields = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    corrupt = T.StructField(CORRUPT_COLUMN, T.StringType())
    loose = T.StructType([T.StructField(f.name, T.VariantType()) if f.name in text_fields else f for f in schema.fields] + [corrupt])
    parsed = F.from_json(text, loose, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN,
        "allowNonNumericNumbers": "false", "allowSingleQuotes": "false",
    })

    def typed(record: Column) -> Column:
        kinds = {c: F.schema_of_variant(record[c]) for c in text_fields}
        fields = [F.when(kinds[f.name] == "STRING", F.try_variant_get(record[f.name], "$", "string")).alias(f.name)
                  if f.name in text_fields else record[f.name].alias(f.name) for f in schema.fields]
        wrong = record[CORRUPT_COLUMN].isNotNull()
        for kind in kinds.values():
            wrong = wrong | ~F.coalesce(kind, F.lit("VOID")).isin("STRING", "VOID")
        return F.struct(*fields, F.when(wrong, text).alias(CORRUPT_COLUMN))

    nothing = F.struct(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields), text.alias(CORRUPT_COLUMN))
    return F.when(is_single_object(text), F.transform(F.array(parsed), typed)[0]).otherwise(nothing)


def is_single_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else follows it; the parser's leniencies apply.

    Put before a further element, the text must give an array of exactly two:
    a bracket that closes the array early, or a further value, changes that.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & alone, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one object in strict JSON."""
    return is_single_object(text) & F.try_parse_json(text).isNotNull()


def usable_number(c: Column) -> Column:
    """Non-null and, for floating types, not NaN."""
    return c.isNotNull() & ~F.isnan(c)
