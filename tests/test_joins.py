"""Size-checked joins of statistics tables."""

import json

from flowgauge.functions import joins


def test_measure_counts_rows_and_json_bytes(spark):
    rows = [(1, [1.0, 2.0], "a"), (2, None, None), (3, [], "é")]
    stats = spark.createDataFrame(rows, "k int, v array<double>, s string")
    expected = 0
    for k, v, s in rows:
        doc = {"k": k}
        if v is not None:
            doc["v"] = v
        if s is not None:
            doc["s"] = s
        expected += len(json.dumps(doc, separators=(",", ":"), ensure_ascii=False).encode("utf-8"))
    assert joins.measure(stats) == (3, expected)


def test_broadcast_and_shuffle_branches_agree(spark):
    data = spark.range(50).selectExpr("id", "CAST(id % 4 AS INT) AS k")
    stats = spark.createDataFrame([(0, 1.5), (1, 2.5), (1, 3.5), (7, 9.0)], "k int, x double")
    small = joins.attach_small(data, stats, on=["k"], how="left")
    forced = joins.attach_small(data, stats, on=["k"], how="left", max_bytes=1)
    plain = data.join(stats, on="k", how="left")

    def bag(df):
        return sorted(tuple(r) for r in df.select("id", "k", "x").collect())

    assert bag(small) == bag(plain) == bag(forced)
    assert len(bag(plain)) == 50 - 13 + 2 * 13
