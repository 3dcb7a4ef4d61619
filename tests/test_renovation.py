"""Renovation plans and measured class changes, compared with plain Python on whole tables."""

import math
import os
from collections import defaultdict
from statistics import mean

import pytest
from wattgap.plans import dashboard, models

DIRS = ["sf0.001", "odd"]


@pytest.mark.parametrize("name", DIRS)
def test_renovation_plan(spark, data_root, name):
    base = os.path.join(data_root, name)
    region = {r.dwelling_id: r.code_region for r in spark.read.parquet(f"{base}/dwellings_to_score.parquet").collect()}
    best = {}
    for r in dashboard.renovation_payback(spark, base).collect():
        if r.payback_years is not None and not math.isnan(r.payback_years):
            row = (r.payback_years, r.classe_arrivee, r.cost_eur, r.saving_eur)
            best[r.dwelling_id] = min(row, best.get(r.dwelling_id, row))
    regions = defaultdict(list)
    for dwelling, row in best.items():
        regions[region[dwelling]].append((row[0], dwelling, *row[1:]))
    expected = {}
    for code, rows in regions.items():
        cost = saving = 0.0
        for place, (years, dwelling, label, c, s) in enumerate(sorted(rows), 1):
            cost, saving = cost + c, saving + s
            expected[dwelling] = (code, label, place, *(pytest.approx(x) for x in (c, s, years, cost, saving)))
    got = dashboard.plan_renovations_by_region(spark, base).collect()
    assert len(got) == len(expected) > 0
    for r in got:
        assert expected[r.dwelling_id] == (
            r.code_region, r.classe_arrivee, r.rang, r.cost_eur, r.saving_eur, r.payback_years, r.cost_cumul_eur, r.saving_cumul_eur
        )


def test_model_errors_cover_all_rows(spark, small_dir):
    rows = defaultdict(list)
    for r in models.training_frame(spark, small_dir).collect():
        rows[r.etiquette_dpe].append(abs(r.conso_dpe_kwh - r.conso_reelle_kwh))
    got = models.model_error_by_class(spark, small_dir).collect()
    assert {r.etiquette_dpe: (r.n, pytest.approx(r.mae_dpe_kwh)) for r in got} == {k: (len(v), mean(v)) for k, v in rows.items()}
    assert sum(r.n * r.mae_modele_kwh for r in got) < sum(r.n * r.mae_dpe_kwh for r in got)
