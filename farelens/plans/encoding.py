"""Feature encoding queries: discovery, indexes, one-hot, scaling, layout, apply, save/load."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.features import (
    NUMERIC_VECTOR,
    discover_categorical,
    fit_rows,
    label_counts,
    label_frequencies,
    layout_frame,
    number_ranges,
    ranked_entries,
    scaled_value,
)
from farelens.operators.prepare import features_usable
from farelens.operators.table_encoding import TableEncoding
from farelens.plans.common import QUOTES, accepted_messages, add_counts, quotes
from farelens.schema import DEFAULT_SPEC
from farelens.session import scratch_path
from farelens.sources.tables import read_table


# Rows an encoding learns from, as SQL: price known, numbers usable.
_FIT_ROWS = """
SELECT * FROM fare_quotes
WHERE price IS NOT NULL AND duration IS NOT NULL AND NOT isnan(duration) AND days_left IS NOT NULL
"""

# Labels of each text column ranked by count descending, then by label.
LABEL_RANKS_SQL = f"""
WITH fit AS ({_FIT_ROWS}),
pairs AS (
  SELECT 'airline' AS column_name, airline AS label FROM fit UNION ALL
  SELECT 'flight', flight FROM fit UNION ALL
  SELECT 'source_city', source_city FROM fit UNION ALL
  SELECT 'departure_time', departure_time FROM fit UNION ALL
  SELECT 'stops', stops FROM fit UNION ALL
  SELECT 'arrival_time', arrival_time FROM fit UNION ALL
  SELECT 'destination_city', destination_city FROM fit UNION ALL
  SELECT 'class', class FROM fit
),
counts AS (SELECT column_name, label, count(*) AS n FROM pairs WHERE label IS NOT NULL GROUP BY 1, 2)
SELECT column_name, label, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, label) - 1 AS DOUBLE) AS idx
FROM counts
"""

# Minimum and maximum of the numeric features over the fit rows, then each fit row scaled.
SCALED_NUMBERS_SQL = f"""
WITH fit AS ({_FIT_ROWS}),
r AS (SELECT min(duration) AS dmin, max(duration) AS dmax,
             min(days_left) AS lmin, max(days_left) AS lmax FROM fit)
SELECT id,
       CASE WHEN dmax = dmin THEN 0.5 ELSE (duration - dmin) / (dmax - dmin) END AS duration_scaled,
       CASE WHEN lmax = lmin THEN 0.5 ELSE (days_left - lmin) / CAST(lmax - lmin AS DOUBLE) END AS days_left_scaled
FROM fit, r
"""

# The numeric pair of every quote with usable numbers.
NUMERIC_PAIRS_SQL = """
SELECT id, [CAST(duration AS DOUBLE), CAST(days_left AS DOUBLE)] AS numeric
FROM fare_quotes
WHERE duration IS NOT NULL AND NOT isnan(duration) AND days_left IS NOT NULL
"""

# Block layout of the feature vector: one-hot blocks (labels + 1), then one slot per number.
ENCODING_LAYOUT_SQL = f"""
WITH fit AS ({_FIT_ROWS}),
k AS (
  SELECT 0 AS ord, 'airline' AS block, count(DISTINCT airline) + 1 AS width FROM fit UNION ALL
  SELECT 1, 'flight', count(DISTINCT flight) + 1 FROM fit UNION ALL
  SELECT 2, 'source_city', count(DISTINCT source_city) + 1 FROM fit UNION ALL
  SELECT 3, 'departure_time', count(DISTINCT departure_time) + 1 FROM fit UNION ALL
  SELECT 4, 'stops', count(DISTINCT stops) + 1 FROM fit UNION ALL
  SELECT 5, 'arrival_time', count(DISTINCT arrival_time) + 1 FROM fit UNION ALL
  SELECT 6, 'destination_city', count(DISTINCT destination_city) + 1 FROM fit UNION ALL
  SELECT 7, 'class', count(DISTINCT class) + 1 FROM fit UNION ALL
  SELECT 8, 'duration', 1 UNION ALL
  SELECT 9, 'days_left', 1
),
r AS (SELECT min(duration) AS dmin, max(duration) AS dmax,
             CAST(min(days_left) AS DOUBLE) AS lmin, CAST(max(days_left) AS DOUBLE) AS lmax FROM fit)
SELECT block,
       CAST(coalesce(sum(width) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER)
         AS offset,
       CAST(width AS INTEGER) AS width,
       CASE block WHEN 'duration' THEN dmin WHEN 'days_left' THEN lmin END AS min_value,
       CASE block WHEN 'duration' THEN dmax WHEN 'days_left' THEN lmax END AS max_value
FROM k, r
"""


# Text columns of the quote table with their 0-based positions.
TEXT_COLUMN_POSITIONS_SQL = """
SELECT CAST(ordinal_position - 1 AS INTEGER) AS position, column_name
FROM information_schema.columns
WHERE table_name = 'fare_quotes' AND data_type = 'VARCHAR'
"""

# Per fit row and text column: vector width (labels + 1) and the set slot (rank, or k when null or unseen).
ONE_HOT_SLOTS_SQL = f"""
WITH fit AS ({_FIT_ROWS}),
ranks AS ({LABEL_RANKS_SQL}),
k AS (SELECT column_name, count(*) AS k FROM ranks GROUP BY column_name),
cells AS (
  SELECT id, 'airline' AS column_name, airline AS value FROM fit UNION ALL
  SELECT id, 'flight', flight FROM fit UNION ALL
  SELECT id, 'source_city', source_city FROM fit UNION ALL
  SELECT id, 'departure_time', departure_time FROM fit UNION ALL
  SELECT id, 'stops', stops FROM fit UNION ALL
  SELECT id, 'arrival_time', arrival_time FROM fit UNION ALL
  SELECT id, 'destination_city', destination_city FROM fit UNION ALL
  SELECT id, 'class', class FROM fit
)
SELECT c.id, c.column_name, CAST(k.k + 1 AS INTEGER) AS width,
       CAST(coalesce(r.idx, k.k) AS INTEGER) AS slot
FROM cells c JOIN k ON c.column_name = k.column_name
LEFT JOIN ranks r ON r.column_name = c.column_name AND r.label = c.value
"""


# Non-zero feature vector entries of each fit row: one-hot blocks in column order (offset plus
# rank, or plus k when null), then scaled duration at W-2 and scaled days_left at W-1.
FEATURE_ENTRIES_SQL = f"""
WITH fit AS ({_FIT_ROWS}),
ranks AS ({LABEL_RANKS_SQL}),
ord AS (SELECT * FROM (VALUES ('airline', 0), ('flight', 1), ('source_city', 2), ('departure_time', 3),
                              ('stops', 4), ('arrival_time', 5), ('destination_city', 6), ('class', 7)) AS t(column_name, o)),
k AS (SELECT ord.column_name, ord.o, count(ranks.label) AS k
      FROM ord LEFT JOIN ranks ON ranks.column_name = ord.column_name GROUP BY ord.column_name, ord.o),
offs AS (SELECT column_name, k,
                coalesce(sum(k + 1) OVER (ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
         FROM k),
w AS (SELECT sum(k + 1) + 2 AS w FROM k),
r AS (SELECT min(duration) AS dmin, max(duration) AS dmax, min(days_left) AS lmin, max(days_left) AS lmax FROM fit),
cells AS (
  SELECT id, 'airline' AS column_name, airline AS value FROM fit UNION ALL
  SELECT id, 'flight', flight FROM fit UNION ALL
  SELECT id, 'source_city', source_city FROM fit UNION ALL
  SELECT id, 'departure_time', departure_time FROM fit UNION ALL
  SELECT id, 'stops', stops FROM fit UNION ALL
  SELECT id, 'arrival_time', arrival_time FROM fit UNION ALL
  SELECT id, 'destination_city', destination_city FROM fit UNION ALL
  SELECT id, 'class', class FROM fit
),
entries AS (
  SELECT c.id, CAST(o.off + coalesce(rk.idx, o.k) AS INTEGER) AS position, 1.0 AS value
  FROM cells c JOIN offs o ON o.column_name = c.column_name
  LEFT JOIN ranks rk ON rk.column_name = c.column_name AND rk.label = c.value
  UNION ALL
  SELECT id, CAST(w.w - 2 AS INTEGER),
         CASE WHEN r.dmax = r.dmin THEN 0.5 ELSE (duration - r.dmin) / (r.dmax - r.dmin) END
  FROM fit, w, r
  UNION ALL
  SELECT id, CAST(w.w - 1 AS INTEGER),
         CASE WHEN r.lmax = r.lmin THEN 0.5 ELSE (days_left - r.lmin) / CAST(r.lmax - r.lmin AS DOUBLE) END
  FROM fit, w, r
)
SELECT id, position, value FROM entries WHERE value <> 0
"""


def categorical_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text columns of the quote table with their positions; reads the schema only."""
    found = discover_categorical(read_table(spark, base_dir, QUOTES).schema)
    return spark.createDataFrame(found, "position int, column_name string")


def _fit_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return fit_rows(quotes(spark, base_dir), DEFAULT_SPEC)


def string_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels per text column with their counts and frequency ranks, from the fit rows."""
    return label_counts(_fit_quotes(spark, base_dir), DEFAULT_SPEC.text_features()).select(
        "column_name", "label", "n", "idx")


def ranked_encoding(spark: SparkSession, base_dir: str, path: str | None = None) -> tuple[DataFrame, TableEncoding]:
    """The quote fit rows and the encoding learned from them, saved under ``path``, by default a new scratch folder."""
    rows = _fit_quotes(spark, base_dir)
    return rows, TableEncoding.fit(rows, path or scratch_path(spark, "encoding"))


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fit row and text column: vector width (labels + 1) and the set slot."""
    rows, encoding = ranked_encoding(spark, base_dir)
    text = encoding.layout[: len(DEFAULT_SPEC.text_features())]
    return ranked_entries(rows, encoding.ranks, text, ["id"]).select("id", "column_name", "width", "slot")


def numeric_assemble(spark: SparkSession, base_dir: str, counts: str | None = None) -> DataFrame:
    """The numeric pair of each quote with usable numbers.

    Null or NaN numbers are never filled: such rows are left out. Their number
    is added to the table in ``counts``, by default a new scratch folder.
    """
    df, usable = quotes(spark, base_dir), features_usable(DEFAULT_SPEC.numeric_features())
    add_counts(spark, counts or scratch_path(spark, "numeric-counts"), refused=df.where(~usable).count())
    assembler = VectorAssembler(inputCols=DEFAULT_SPEC.numeric_features(), outputCol=NUMERIC_VECTOR)
    return assembler.transform(df.where(usable)).select("id", vector_to_array(F.col(NUMERIC_VECTOR)).alias("numeric"))


def min_max_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled duration and days_left of each fit row, by the fit rows' range."""
    rows = _fit_quotes(spark, base_dir)
    return rows.select("id", *(scaled_value(F.col(b.name), b).alias(f"{b.name}_scaled") for b in number_ranges(rows)))


def feature_assemble(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-zero feature vector entries of each fit row: id, position, value."""
    rows, encoding = ranked_encoding(spark, base_dir)
    return encoding.entries(rows, ["id"])


def encoding_fit(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The learned encoding's block layout and numeric ranges; the encoding is saved at ``path`` for later scoring."""
    _, encoding = ranked_encoding(spark, base_dir, path)
    return layout_frame(spark, encoding.layout)


def encoding_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quote-fitted encoding applied to accepted messages: non-zero entries."""
    _, encoding = ranked_encoding(spark, base_dir)
    return encoding.entries(accepted_messages(spark, base_dir), ["message_id"])


def encoding_save_load(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Encode accepted messages with an encoding saved and loaded in a separate session."""
    path = path or scratch_path(spark, "encoding")
    ranked_encoding(spark, base_dir, path)
    other = spark.newSession()
    return TableEncoding.load(other, path).entries(accepted_messages(other, base_dir), ["message_id"])


def unseen_category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text column: accepted messages, values never seen in training, nulls, and their share.

    Message values are counted per distinct value first, so the join with the
    training labels involves distinct values only and a hot value is one row.
    """
    cols = DEFAULT_SPEC.text_features()
    labels = label_frequencies(_fit_quotes(spark, base_dir), cols).select("column_name", "label")
    accepted = accepted_messages(spark, base_dir)
    values = accepted.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]))
        .alias("p")).select("p.column_name", "p.value")
    per_value = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    joined = per_value.join(
        labels.withColumn("known", F.lit(True)),
        (per_value["column_name"] == labels["column_name"]) & (per_value["value"] == labels["label"]),
        "left",
    ).select(per_value["column_name"], "value", "cnt", "known")
    stats = joined.groupBy("column_name").agg(
        F.sum("cnt").alias("rows"),
        F.sum(F.when(F.col("value").isNotNull() & F.col("known").isNull(), F.col("cnt")).otherwise(0)).alias("unseen"),
        F.sum(F.when(F.col("value").isNull(), F.col("cnt")).otherwise(0)).alias("nulls"),
    )
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(stats, "column_name", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    unseen = F.coalesce(F.col("unseen"), F.lit(0)).cast("bigint")
    nulls = F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint")
    return out.select(
        "column_name", rows.alias("rows"), unseen.alias("unseen"), nulls.alias("nulls"),
        F.when(rows > 0, (unseen + nulls) / rows).alias("share"),
    )
