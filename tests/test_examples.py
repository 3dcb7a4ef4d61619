"""Worked examples of the rules, on small rows built here."""

import datetime

import pytest

from wattgap.operators import ml, prepare, renovation, stats


def test_class_gain_and_payback_example(spark):
    seg = spark.createDataFrame(
        [("G", 9000.0), ("G", 11000.0), ("E", 7000.0)], "etiquette_dpe string, conso_reelle_kwh double"
    )
    gains = renovation.class_gains(seg)
    g_to_e = gains.where("classe_depart = 'G' AND classe_arrivee = 'E'").first()
    assert (g_to_e.n_depart, g_to_e.n_arrivee, g_to_e.gain_kwh) == (2, 1, 3000.0)
    dwellings = spark.createDataFrame(
        [(1, "G", 80.0), (2, "G", None), (3, "E", 50.0), (4, "H", 70.0)],
        "dwelling_id long, etiquette_dpe string, surface_habitable double",
    )
    out = {r.dwelling_id: r for r in renovation.renovation_payback(dwellings, gains).collect()}
    assert set(out) == {1, 2}  # E has no better class with rows; H is not a class
    r = out[1]
    assert (r.classe_arrivee, r.n_classes, r.saving_eur, r.cost_eur) == ("E", 2, 600.0, 28000.0)
    assert r.payback_years == pytest.approx(46.6667, rel=1e-4)
    assert out[2].cost_eur is None and out[2].payback_years is None


def test_payback_is_null_when_too_long(spark):
    gains = spark.createDataFrame([("G", "E", 100.0)], "classe_depart string, classe_arrivee string, gain_kwh double")
    row = renovation.class_change_payback(gains).first()
    assert row.cost_eur == 28000.0 and row.payback_years is None


def test_prediction_gap_and_bill_example(spark):
    rows = [(1, 4000.0, 3000.0), (2, 0.0, 3000.0), (3, 5.0, None)]
    scored = spark.createDataFrame(rows, "dwelling_id long, conso_dpe_kwh double, prediction double")
    out = {r.dwelling_id: r for r in ml.prediction_gap_and_bill(scored).collect()}
    assert (out[1].ecart_kwh, out[1].ecart_pct, out[1].facture_eur) == (-1000.0, -25.0, 600.0)
    assert (out[2].ecart_kwh, out[2].ecart_pct, out[2].facture_eur) == (None, None, 600.0)
    assert out[3].facture_eur is None


def test_numeric_coercion_examples(spark):
    cert = spark.createDataFrame(
        [("a", "12.0", "6600.0"), ("b", "2.5", "06600"), ("c", "3.5", " 75001 "), ("d", "12 bis", "12D"), ("e", None, "")],
        "numero_dpe string, numero_voie_ban string, code_postal_brut string",
    )
    got = {r.numero_dpe: (r.numero_voie_num, r.code_postal_num) for r in prepare.coerce_numeric(cert).collect()}
    assert got == {"a": (12, 6600.0), "b": (2, 6600.0), "c": (4, 75001.0), "d": (None, None), "e": (None, None)}


def test_per_dwelling_example(spark):
    meter = spark.createDataFrame(
        [(30.0, 12), (30.0, 0), (30.0, None), (float("nan"), 3), (-6.0, 3)],
        "consommation_annuelle_totale_de_l_adresse_mwh double, nombre_de_logements int",
    )
    got = [(r.conso_par_logement_MWh, r.conso_par_logement_kWh) for r in prepare.per_dwelling_consumption(meter).collect()]
    assert got == [(2.5, 2500.0), (None, None), (None, None), (None, None), (-2.0, -2000.0)]


def test_plausibility_bounds(spark):
    rows = [(s, "maison", 100.0, "D") for s in (8.9, 9.0, 500.0, 500.1)]
    rows += [(50.0, "immeuble", 100.0, "D"), (50.0, "maison", 100.0, None), (50.0, "Maison", 100.0, "D"),
             (float("nan"), "maison", 100.0, "D"), (50.0, "appartement", 49.9, "x")]
    df = spark.createDataFrame(
        rows, "surface_habitable_logement double, type_batiment string, conso_5_usages_par_m2_ep double, etiquette_dpe string"
    )
    kept = [r.surface_habitable_logement for r in prepare.plausible_certificates(df).collect()]
    assert kept == [9.0, 500.0]


def test_strict_dates(spark):
    cols = ["date_etablissement_dpe", "date_fin_validite_dpe", "date_reception_dpe",
            "date_visite_diagnostiqueur", "date_derniere_modification_dpe"]
    values = ["2023-02-28", " 2024-02-29 ", "2023-02-30", "15/06/2022", "n/d"]
    df = spark.createDataFrame([tuple(values)], ", ".join(f"{c} string" for c in cols))
    row = prepare.parse_certificate_dates(df).first()
    assert row.date_etablissement_dpe == datetime.date(2023, 2, 28)
    assert row.date_fin_validite_dpe == datetime.date(2024, 2, 29)
    assert row.date_reception_dpe is None and row.date_visite_diagnostiqueur is None
    assert row.date_derniere_modification_dpe is None and row.annee_dpe is None


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "a double, p double")
    r = stats.regression_metrics(df, "a", "p").first()
    assert r.mae == pytest.approx(2.0) and r.rmse == pytest.approx(2.1602, rel=1e-4)
    assert r.r2 == pytest.approx(-6.0) and r.n == 3


def test_histogram_of_a_single_value(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "ecart_kwh_logement double")
    rows = stats.gap_histogram(df).collect()
    assert [tuple(r) for r in rows] == [(1, 5.0, 5.0, 2)]
    assert stats.gap_histogram(df.limit(0)).count() == 0


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in range(0, 91)], "ecart_kwh_logement double")
    rows = stats.gap_histogram(df).collect()
    assert len(rows) == 45 and rows[-1].n == 3 and sum(r.n for r in rows) == 91
