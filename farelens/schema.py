"""The fare record and the column roles used throughout the library."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The eight text features, in record order.
TEXT_COLUMNS: tuple[str, ...] = (
    "airline",
    "flight",
    "source_city",
    "departure_time",
    "stops",
    "arrival_time",
    "destination_city",
    "class",
)
# The numeric features, in vector order.
NUMERIC_COLUMNS: tuple[str, ...] = ("duration", "days_left")
LABEL = "price"
RECORD_COLUMNS: tuple[str, ...] = ("id", *TEXT_COLUMNS, *NUMERIC_COLUMNS, LABEL)
CORRUPT_COLUMN = "_corrupt_record"


def record_schema(id_type: T.DataType = T.IntegerType(), price_type: T.DataType = T.DoubleType()) -> T.StructType:
    """The 12-field fare record; every field nullable."""
    return T.StructType(
        [T.StructField("id", id_type)]
        + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
        + [
            T.StructField("duration", T.DoubleType()),
            T.StructField("days_left", T.IntegerType()),
            T.StructField(LABEL, price_type),
        ]
    )


# The record as it travels in a message: 32-bit id, double price.
MESSAGE_RECORD_SCHEMA = record_schema(T.IntegerType(), T.DoubleType())
# The record as stored in the raw quote table: 64-bit id, whole-number price.
QUOTE_SCHEMA = record_schema(T.LongType(), T.LongType())
# The record after the label cast: 64-bit id, double price.
FARE_SCHEMA = record_schema(T.LongType(), T.DoubleType())

# A message as a topic delivers it (Kafka column names mapped to ours).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("partition_offset", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns are text features, numeric features and the label."""

    categorical: tuple[str, ...] = TEXT_COLUMNS
    numeric: tuple[str, ...] = NUMERIC_COLUMNS
    label: str = LABEL
    exclude: tuple[str, ...] = field(default=())

    def text_features(self) -> list[str]:
        return [c for c in self.categorical if c not in self.exclude]

    def numeric_features(self) -> list[str]:
        return [c for c in self.numeric if c not in self.exclude]

    def to_dict(self) -> dict:
        return {
            "categorical": list(self.text_features()),
            "numeric": list(self.numeric_features()),
            "label": self.label,
        }

    @staticmethod
    def from_dict(d: dict) -> "FeatureSpec":
        return FeatureSpec(tuple(d["categorical"]), tuple(d["numeric"]), d["label"])


DEFAULT_SPEC = FeatureSpec()
