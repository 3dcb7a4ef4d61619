"""Randomised properties (hypothesis), a few examples each to keep Spark time low."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wattgap.operators import linkage, quantiles, stats

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
years = st.lists(st.integers(2015, 2026), min_size=0, max_size=7)


def greedy(meter_years, cert_years):
    free = sorted(set(cert_years))
    out = []
    for y in sorted(set(meter_years)):
        if not free:
            break
        best = min(free, key=lambda x: (abs(x - y), x))
        free.remove(best)
        out.append((y, best))
    return out


@SETTINGS
@given(groups=st.lists(st.tuples(years, years), min_size=1, max_size=4))
def test_pairing_is_the_greedy_walk(spark, groups):
    meter = [(f"a{i}", y) for i, (m, _) in enumerate(groups) for y in m]
    cert = [(f"a{i}", y) for i, (_, c) in enumerate(groups) for y in c]
    mdf = spark.createDataFrame(meter, "adress_ban string, annee int")
    cdf = spark.createDataFrame(cert, "adresse_ban string, annee_dpe int")
    got = sorted(tuple(r) for r in linkage.pair_years(mdf, cdf).collect())
    exp = sorted((f"a{i}", a, b) for i, (m, c) in enumerate(groups) for a, b in greedy(m, c))
    assert got == exp
    for i, (m, c) in enumerate(groups):
        mine = [p for p in got if p[0] == f"a{i}"]
        assert len(mine) == min(len(set(m)), len(set(c)))
        assert len({p[2] for p in mine}) == len(mine)


@SETTINGS
@given(
    values=st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=60),
    q=st.floats(0, 1),
)
def test_quantile_matches_numpy(spark, values, q):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = quantiles.exact_quantiles(df, "v", [q]).first()[0]
    assert got == pytest.approx(float(np.quantile(np.array(values), q, method="linear")), rel=1e-9, abs=1e-6)


def test_reports_do_not_depend_on_partitioning(spark, mid_dir):
    from wattgap.plans import dashboard

    rows = dashboard.analysed(spark, mid_dir)
    for report in (stats.gap_by_class, stats.describe_gaps, stats.segment_summary):
        a = sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in report(rows).collect())
        b = sorted(
            tuple(round(x, 6) if isinstance(x, float) else x for x in r)
            for r in report(rows.repartition(13, "numero_dpe")).collect()
        )
        assert a == b
