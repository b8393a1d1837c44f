import json

from pyspark.sql import functions as F

from farelens.functions.payload import bytes_to_text, text_to_bytes
from farelens.operators.messages import decode_messages, redeliveries

VALID = {"id": 1, "airline": "carrier_1", "flight": "FL-7", "source_city": "city_0", "departure_time": "slot_1",
         "stops": "zero", "arrival_time": "slot_2", "destination_city": "city_3", "class": "basic",
         "duration": 2.17, "days_left": 3, "price": 12500.0}


def _payloads():
    # Made-up messages covering each kind of bad payload.
    def with_(**kw):
        d = dict(VALID)
        d.update(kw)
        return json.dumps(d).encode()

    def without(k):
        d = dict(VALID)
        d.pop(k)
        return json.dumps(d).encode()

    upper = dict(VALID)
    upper["ID"] = upper.pop("id")
    return [
        (0, json.dumps(VALID).encode()),
        (1, with_(extra="x")),
        (2, json.dumps(upper).encode()),
        (3, with_(airline=None)),
        (4, without("price")),
        (5, without("duration")),
        (6, json.dumps(VALID).replace('"days_left": 3', '"days_left": 3.0').encode()),
        (7, with_(duration="2.5")),
        (8, b'{"id": 1, "airline'),
        (9, b"[" + json.dumps(VALID).encode() + b"]"),
        (10, b""),
        (11, None),
        (12, json.dumps(VALID).replace("FL-7", "FL-\\u00e9").encode().replace(b"\\u00e9", b"\xff\xfe")),
    ]


def test_decode_reasons_and_fields(spark):
    df = spark.createDataFrame(_payloads(), "message_id long, value binary")
    out = {r.message_id: r for r in decode_messages(df).collect()}
    assert out[0].reason is None and out[0].duration == 2.17 and out[0].malformed is False
    assert out[1].reason is None
    assert out[2].id is None and out[2].reason is None
    assert out[3].airline is None and out[3].reason is None
    assert out[4].price is None and out[4].reason is None
    assert out[5].reason == "missing_feature" and out[5].malformed is False
    assert out[6].reason == "bad_type" and out[6].days_left is None and out[6].duration == 2.17
    assert out[7].reason == "bad_type" and out[7].duration is None and out[7].days_left == 3
    assert out[8].reason == "not_json" and out[8].id is None and out[8].malformed
    assert out[9].reason == "not_json" and out[9].airline is None
    assert out[10].reason == "null_payload" and out[10].malformed
    assert out[11].reason == "null_payload" and out[11].malformed
    assert out[12].reason is None and out[12].flight == "FL-\ufffd\ufffd"


def test_payload_text_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(b"ok \xc3\xa9",), (b"bad \xff",), (b"",), (None,)], "value binary")
    rows = df.select(bytes_to_text(F.col("value")).alias("t")).collect()
    assert [r.t for r in rows] == ["ok \u00e9", "bad \ufffd", "", None]
    back = df.select(text_to_bytes(bytes_to_text(F.col("value"))).alias("b")).collect()
    assert bytes(back[0].b) == b"ok \xc3\xa9" and back[3].b is None


def test_redeliveries_count_cross_partition_copies(spark):
    # Made-up messages: one payload sent three times over two partitions, one sent once.
    rows = [(0, "t", 0, 0, b"a"), (1, "t", 1, 0, b"a"), (2, "t", 0, 1, b"b"), (3, "t", 1, 1, b"a"),
            (4, "t", 1, 2, None)]
    df = spark.createDataFrame(rows, "message_id long, topic string, topic_partition int, "
                                     "partition_offset long, value binary")
    out = {r.topic_partition: (r.messages, r.redelivered) for r in redeliveries(df).collect()}
    assert out == {0: (2, 0), 1: (2, 2)}
