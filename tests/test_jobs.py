"""Jobs on small made-up tables, held against plain Python, and on the stored tables."""

import datetime
import os
from collections import Counter

import pytest

from farelens.operators.drift import number_distance, text_distance
from farelens.operators.messages import first_copies
from farelens.plans.common import messages
from farelens.plans.project import csv_to_live_scores

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def quote(id, airline="Ava", duration=2.0, days_left=3, price=100, city="Zélbourg"):
    return (id, airline, "AV-1", city, "noon", "nonstop", "night", "B", "economy", duration, days_left, price)


def share_distance(live, trained, at_most):
    values = {*live, *trained}
    gaps = []
    for v in values:
        held = [(sum(x <= v for x in side) if at_most else side.count(v)) / len(side) for side in (live, trained)]
        gaps.append(abs(held[0] - held[1]))
    return max(gaps) if at_most else sum(gaps) / 2


@pytest.mark.parametrize("kind", ["label", "x"])
def test_distances_match_plain_python(spark, kind):
    days = {1: [1, 1, 2, 9], 2: [3], 3: [5, 6, 7]}
    trained = [1, 2, 2, 3, 5, 5, 5, 8]

    def table(groups, columns):
        counted = [(*g, "f", v if kind == "x" else str(v), n, len(vs)) for g, vs in groups for v, n in Counter(vs).items()]
        return spark.createDataFrame(counted, f"{columns} feature string, {kind} {'int' if kind == 'x' else 'string'}, n long, total long")

    distance = number_distance if kind == "x" else text_distance
    got = distance(table([((d,), vs) for d, vs in days.items()], "day int,"), table([((), trained)], ""), ["day"])
    assert {r.day: pytest.approx(r.distance) for r in got.collect()} == {
        d: share_distance(vs, trained, kind == "x") for d, vs in days.items()}


def test_first_copy_has_the_smallest_number(spark):
    rows = spark.createDataFrame([(3, b"a"), (1, b"a"), (2, b"b"), (5, None), (4, None)], "message_id long, value binary")
    assert sorted(r.message_id for r in first_copies(rows).collect()) == [1, 2, 4]


def test_csv_exports_to_live_scores(spark, tmp_dir):
    header = ",airline,flight,source_city,departure_time,stops,arrival_time,destination_city,class,duration,days_left,price"
    lines = [f"{i},Ava,AV-{i % 3},A,noon,nonstop,night,B,economy,{2 + i % 5}.5,{i % 7},{1000 * (1 + i % 5)}" for i in range(40)]
    lines += ["40,Ava,AV-1,A,noon,nonstop,night,B,economy,,3,500", "41,Ava,AV-1,A,noon,nonstop,night,B,economy,2.5,3,100001"]
    spark.createDataFrame([("\n".join([header, *lines]),)], "value string").coalesce(1).write.text(f"{tmp_dir}/exports")
    row = csv_to_live_scores(spark, f"{tmp_dir}/exports", f"{tmp_dir}/run").first()
    assert (row.kept, row.published) == (41, 13) and row.scored + row.rejected == 13 and row.mae <= row.rmse
