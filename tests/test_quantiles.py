"""Exact quantiles against numpy's linear interpolation."""

import numpy as np
import pytest

from wattgap.operators import quantiles


def expected(values, q):
    return float(np.quantile(np.array(values, dtype=float), q, method="linear"))


QS = [0.0, 0.01, 0.25, 0.5, 0.995, 1.0]


def check_groups(spark, groups):
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows + [("none", None), (None, 1.0), ("nan", float("nan"))], "g string, v double")
    got = {r["g"]: r for r in quantiles.exact_quantiles(df, "v", QS, ["g"]).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        for i, q in enumerate(QS):
            assert got[g][f"q{i}"] == pytest.approx(expected(values, q), rel=1e-12, abs=1e-9), (g, q)


def test_grouped_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    large = np.r_[rng.normal(100, 30, 120_000), np.full(30_000, 100.0)]
    check_groups(spark, {"a": [3.0], "b": [2.0, 1.0], "c": rng.normal(0, 1, 5), "large": large})


def test_long_ranges_are_cut_until_they_can_be_ranked(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "RANKED", 50)
    monkeypatch.setattr(quantiles, "CUTS", 64)
    rng = np.random.default_rng(1)
    check_groups(spark, {
        "two": [1.0, 2.0], "equal": np.full(500, 7.0), "steps": rng.integers(-3, 4, 900), "near": 1e9 + rng.random(400) / 1e3,
        "far": np.r_[rng.lognormal(0, 40, 600), -rng.lognormal(0, 40, 600), 1e300, -1e300],
    })


def test_quantiles_of_a_whole_table_are_cut_too(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "RANKED", 50)
    values = np.random.default_rng(3).gamma(2, 3000, 5000)
    row = quantiles.exact_quantiles(spark.createDataFrame([(float(v),) for v in values], "v double"), "v", QS).first()
    assert list(row) == pytest.approx([expected(values, q) for q in QS])


def test_global_quantile_documented_case(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "v double")
    row = quantiles.exact_quantiles(df, "v", [0.995, 0.25]).first()
    assert row["q0"] == pytest.approx(3.985)
    assert row["q1"] == pytest.approx(1.75)


def test_empty_input_gives_no_row(spark):
    df = spark.createDataFrame([], "v double")
    assert quantiles.exact_quantiles(df, "v", [0.5]).count() == 0


def test_approximate_trim_keeps_about_the_right_share(spark, mid_dir):
    from pyspark.sql import functions as F

    from wattgap.operators import features
    from wattgap.plans import dashboard

    valid = features.valid_pairs(dashboard.linked(spark, mid_dir))
    cut = quantiles.approx_quantiles(valid, "conso_dpe_kwh", [0.995]).first()[0]
    share = valid.agg(F.avg((F.col("conso_dpe_kwh") <= cut).cast("double"))).first()[0]
    assert 0.994 <= share <= 0.996
    kept = features.gap_features_approx(dashboard.linked(spark, mid_dir))
    assert kept.count() == valid.where(F.col("conso_dpe_kwh") <= cut).count()
