"""Physical plans stay in the JVM and never pair rows by nested loops."""

import re

import pytest

from wattgap.plans import dashboard, linking

FORBIDDEN = re.compile(r"BroadcastNestedLoopJoin|CartesianProduct|BatchEvalPython|ArrowEvalPython")

JOBS = [
    dashboard.gap_features, dashboard.trim_quantile_band, dashboard.overview_kpis,
    dashboard.describe_gaps, dashboard.gap_by_class, dashboard.segment_summary,
    dashboard.gap_histogram, dashboard.class_gains, dashboard.class_gains_by_region,
    dashboard.renovation_payback, dashboard.facet_values, dashboard.scatter_sample,
    linking.pair_years, linking.expand_pairs, linking.shared_labels, linking.overlap_counts,
    linking.duplicate_report, linking.enrich_geocodes, linking.first_per_address,
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_nested_loops_or_python(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert not FORBIDDEN.search(plan), FORBIDDEN.findall(plan)


def test_scan_receives_filters_and_prunes_columns(spark, small_dir):
    plan = plan_of(dashboard.gap_by_class(spark, small_dir))
    assert "GreaterThan(conso_logement_kwh,0.0)" in plan
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert scans and all(len(s.split(",")) <= 8 for s in scans)
