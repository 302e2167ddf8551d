"""The reduced trailing-mean operator against a brute-force row-by-row window."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from epimart.operators.rolling import trailing_mean_at_date_heads


def brute_force(df, rows):
    w = Window.partitionBy("g").orderBy("d", "k", F.col("v").asc_nulls_last())
    numbered = df.withColumn("rn", F.row_number().over(w))
    frame = Window.partitionBy("g").orderBy("rn").rowsBetween(-(rows - 1), 0)
    valued = numbered.withColumn(
        "m", F.sum(F.col("v").cast("decimal(18,6)")).over(frame).cast("double")
        / F.count("v").over(frame))
    first = Window.partitionBy("g", "d").orderBy("rn")
    return (valued.withColumn("f", F.row_number().over(first)).where("f = 1")
            .select("g", "d", "m"))


def random_rows(seed, n):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        g = rnd.choice(["A", "B", "C", None])
        d = dt.date(2022, 1, 1) + dt.timedelta(days=7 * rnd.randint(0, 12))
        k = rnd.choice(["01", "02", "03", "04", "05"])
        v = None if rnd.random() < 0.2 else rnd.randint(0, 50000) / 100
        rows.append((g, d, k, v))
        if rnd.random() < 0.1:
            rows.append((g, d, k, v))  # exact repeat
    return rows


def test_matches_brute_force_on_random_rows(spark):
    for seed, rows in ((1, 7), (2, 3), (3, 1), (4, 10)):
        df = spark.createDataFrame(random_rows(seed, 400), "g string, d date, k string, v double")
        got = trailing_mean_at_date_heads(df, ["g"], "d", "k", "v", rows=rows, out_col="m")
        expected = brute_force(df, rows)
        a = sorted(got.collect(), key=lambda r: (r["g"] or "", r["d"]))
        b = sorted(expected.collect(), key=lambda r: (r["g"] or "", r["d"]))
        assert [(r["g"], r["d"]) for r in a] == [(r["g"], r["d"]) for r in b]
        for x, y in zip(a, b):
            assert (x["m"] is None and y["m"] is None) or x["m"] == y["m"], (seed, x, y)


def test_all_null_window_is_null(spark):
    df = spark.createDataFrame([("A", dt.date(2022, 1, 1), "01", None)],
                               "g string, d date, k string, v double")
    assert trailing_mean_at_date_heads(df, ["g"], "d", "k", "v", out_col="m").first()["m"] is None


def test_rank_all_matches_a_sort(spark):
    from epimart.operators.topk import rank_all
    rnd = random.Random(7)
    rows = [(f"c{i:04d}", None if rnd.random() < 0.1 else rnd.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "name string, v int")
    ranked = rank_all(df, [F.col("v").desc_nulls_last(), F.col("name").asc_nulls_last()],
                      partitions=7).collect()
    by_rank = [r["name"] for r in sorted(ranked, key=lambda r: r["rank"])]
    expected = [n for n, _ in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))]
    assert by_rank == expected
    assert sorted(r["rank"] for r in ranked) == list(range(1, 501))
