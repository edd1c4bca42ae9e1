"""Exact quantiles against numpy, through the sketch-bracket path and the sort path."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftlens.operators.ranking import exact_quantiles, exact_quantiles_by_sort, global_positions

PROBS = {"p0": 0.0, "p5": 0.05, "p50": 0.5, "p90": 0.9, "p100": 1.0}


@pytest.fixture(scope="module")
def values(spark):
    # Made-up values: a hot group with many ties, a mid-size group, a tiny group,
    # a single-value group and NULLs that must be ignored.
    ids = spark.range(0, 60_000)
    hot = ids.select(F.lit("hot").alias("g"), F.when(F.col("id") % 3 == 0, F.lit(7.0)).otherwise((F.col("id") * 7919 % 10007) / 10.0).alias("v"))
    mid = ids.where(F.col("id") < 2_500).select(F.lit("mid").alias("g"), ((F.col("id") * 104729) % 997 - 500).cast("double").alias("v"))
    tiny = spark.createDataFrame([("tiny", 1.0), ("tiny", 2.0), ("tiny", 3.0), ("tiny", 10.0), ("tiny", None)], "g string, v double")
    one = spark.createDataFrame([("one", 4.5)], "g string, v double")
    return hot.unionByName(mid).unionByName(tiny).unionByName(one)


def _expected(pdf):
    out = {}
    for g, part in pdf.dropna().groupby("g"):
        arr = np.sort(part["v"].to_numpy())
        out[g] = {n: float(np.quantile(arr, p)) for n, p in PROBS.items()}
    return out


@pytest.mark.parametrize("accuracy", [50, 1_000_000])
def test_bracketed_quantiles_match_numpy(spark, values, accuracy):
    expected = _expected(values.toPandas())
    got = {r["g"]: r.asDict() for r in exact_quantiles(values, ["g"], "v", PROBS, accuracy=accuracy).collect()}
    assert set(got) == set(expected)
    for g, exp in expected.items():
        for n, x in exp.items():
            assert got[g][n] == pytest.approx(x, rel=1e-12, abs=1e-9), (g, n)


def test_repeated_narrowing_matches_numpy(spark, values):
    expected = _expected(values.toPandas())
    got = {r["g"]: r.asDict() for r in exact_quantiles(values, ["g"], "v", PROBS, window=1).collect()}
    for g, exp in expected.items():
        assert {n: got[g][n] for n in exp} == pytest.approx(exp, rel=1e-12, abs=1e-9), g


def test_sort_quantiles_match_numpy(spark, values):
    expected = _expected(values.toPandas())
    got = {r["g"]: r.asDict() for r in exact_quantiles_by_sort(values, ["g"], "v", PROBS).collect()}
    for g, exp in expected.items():
        for n, x in exp.items():
            assert got[g][n] == pytest.approx(x, rel=1e-12, abs=1e-9), (g, n)


def test_ungrouped_quantiles_and_empty_input(spark, values):
    arr = np.sort(values.toPandas().dropna()["v"].to_numpy())
    row = exact_quantiles(values, [], "v", PROBS, accuracy=50).first()
    for n, p in PROBS.items():
        assert row[n] == pytest.approx(float(np.quantile(arr, p)), rel=1e-12)
    empty = values.where(F.col("v") > 1e9)
    assert exact_quantiles(empty, [], "v", PROBS).count() == 0
    assert exact_quantiles(empty, ["g"], "v", PROBS).count() == 0


def test_global_positions_are_a_permutation_in_order(spark, values):
    pos = global_positions(values.where(F.col("v").isNotNull()), ["g", "v"], num_partitions=7).collect()
    assert sorted(r["_pos"] for r in pos) == list(range(len(pos)))
    ordered = sorted(pos, key=lambda r: r["_pos"])
    keys = [(r["g"], r["v"]) for r in ordered]
    assert keys == sorted(keys)


def test_missed_windows_fall_back_to_the_sort(spark, values, monkeypatch):
    # Deliberately wrong sketch bounds, so every large group misses its window.
    def wrong_bounds(col, percentage, accuracy=10000):
        return F.array(*[F.lit(1e18)] * len(percentage))

    expected = _expected(values.toPandas())
    monkeypatch.setattr(F, "percentile_approx", wrong_bounds)
    got = {r["g"]: r.asDict() for r in exact_quantiles(values, ["g"], "v", PROBS, accuracy=50).collect()}
    for g, exp in expected.items():
        for n, x in exp.items():
            assert got[g][n] == pytest.approx(x, rel=1e-12, abs=1e-9), (g, n)
