"""Required columns are enforced; optional ones are skipped silently."""

import pytest

from wattgap.operators import features, prepare
from wattgap.sources.tables import MissingColumnError, ingest_certificates, ingest_meter_export


def test_meter_ingest_requires_its_columns(spark):
    df = spark.createDataFrame([(2021, "1 RUE A", 3)], "annee int, adresse string, nombre_de_logements int")
    with pytest.raises(MissingColumnError, match="consommation_annuelle_totale_de_l_adresse_mwh"):
        ingest_meter_export(df)


def test_certificate_ingest_requires_the_number(spark):
    with pytest.raises(MissingColumnError, match="numero_dpe"):
        ingest_certificates(spark.createDataFrame([("x",)], "adresse_ban string"))


def test_certificate_ingest_fills_absent_fields(spark):
    out = ingest_certificates(spark.createDataFrame([("D1", "NA")], "numero_dpe string, etiquette_dpe string"))
    row = out.first()
    assert len(out.columns) == 36 and row.numero_dpe == "D1" and row.etiquette_dpe is None


def test_select_columns_required_and_optional(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert prepare.select_columns(df, ["b", "a"], ["z", "c"]).columns == ["b", "a", "c"]
    with pytest.raises(MissingColumnError, match="q"):
        prepare.select_columns(df, ["a", "q"])


def test_gap_features_require_measured_and_estimate(spark):
    df = spark.createDataFrame([(1.0,)], "conso_logement_kwh double")
    with pytest.raises(MissingColumnError, match="conso_5_usages_ef"):
        features.gap_features(df)


def test_gap_features_worked_example(spark):
    df = spark.createDataFrame(
        [(3000.0, 4000.0, 0.0), (3000.0, 4000.0, None), (0.0, 4000.0, 50.0)],
        "conso_logement_kwh double, conso_5_usages_ef double, surface_habitable double",
    )
    rows = features.gap_features(df).collect()
    assert len(rows) == 2
    for r in rows:
        assert (r.ecart_kwh_logement, r.ecart_relatif, r.ratio_reel_sur_dpe) == (-1000.0, -0.25, 0.75)
        assert r.conso_reelle_kwh_m2 is None and r.conso_dpe_kwh_m2 is None
