"""Model operators on small presets: laws rather than exact numbers."""

import dataclasses
import threading

import pytest
from pyspark.sql import functions as F

from wattgap.operators import ml
from wattgap.plans import dashboard

SMALL = dataclasses.replace(ml.APP, trees=5, rounds=5, forest_depth=4)


@pytest.fixture(scope="module")
def rows(spark, mid_dir):
    return dashboard.analysed(spark, mid_dir)


def test_split_is_deterministic_and_about_a_fifth(rows):
    frame = ml.training_frame(rows)
    a = ml.split_train_test(frame).where("is_test").count()
    b = ml.split_train_test(frame.repartition(7)).where("is_test").count()
    assert a == b
    assert 0.1 < a / frame.count() < 0.3


def test_training_rows_are_spread_alike_however_they_are_stored(rows):
    def parts(df):
        split = ml.prepared_split(df, SMALL)
        return [[tuple(r) for r in part] for part in split.rdd.glom().collect()]

    one_file = parts(rows.coalesce(1))
    assert len(one_file) > 1 and max(map(len, one_file)) < 2 * min(map(len, one_file))
    assert one_file == parts(rows.repartition(5))


def test_linear_residuals_average_zero_on_train(rows):
    split = ml.prepared_split(rows, SMALL)
    train = split.where(~F.col("is_test"))
    model = ml.fit(train, "LinearRegression", SMALL)
    mean_res = ml.raw_predict(model, train).agg(F.avg(F.col("conso_reelle_kwh") - F.col("prediction"))).first()[0]
    scale = train.agg(F.avg("conso_reelle_kwh")).first()[0]
    assert abs(mean_res) < 1e-3 * scale


def test_forest_predictions_within_target_range(rows):
    split = ml.prepared_split(rows, SMALL)
    train = split.where(~F.col("is_test"))
    model = ml.fit(train, "RandomForest", SMALL)
    lo, hi = train.agg(F.min("conso_reelle_kwh"), F.max("conso_reelle_kwh")).first()
    p = ml.raw_predict(model, split.where("is_test")).agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p[0] and p[1] <= hi


def test_bundle_round_trip_and_clamped_predictions(spark, rows, small_dir, tmp_path):
    location = str(tmp_path / "bundle")
    meta = ml.load_or_train(spark, location, lambda: rows, SMALL).first()
    again = ml.load_or_train(spark, location, lambda: 1 / 0, SMALL).first()
    assert meta == again
    dwellings = spark.read.parquet(f"{small_dir}/dwellings_to_score.parquet")
    pred = ml.predict_consumption(spark, location, dwellings)
    assert pred.count() == dwellings.count()
    assert pred.where("prediction < 0").count() == 0
    missing = dwellings.where("conso_dpe_kwh IS NULL OR surface_habitable IS NULL OR annee_construction IS NULL")
    assert pred.join(missing.select("dwelling_id"), "dwelling_id").where("prediction IS NOT NULL").count() == 0
    scored = ml.prediction_gap_and_bill(ml.scored_dwellings(spark, location, dwellings), keep=["etiquette_dpe"])
    plan = ml.predicted_gap_by_class(scored)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    model, _, categorical = ml.load_model(spark, location)
    top = ml.feature_importances(spark, model, categorical, k=4).collect()
    if meta["best_model_name"] == "LinearRegression":
        assert top == []
    else:
        assert len(top) == 4 and 1 >= top[0].importance >= top[3].importance > 0


def test_models_are_fitted_at_the_same_time(spark, monkeypatch):
    all_running = threading.Barrier(3)

    def fit(train, name, preset):
        all_running.wait(timeout=60)
        return name

    monkeypatch.setattr(ml, "fit", fit)
    assert ml.fit_all(spark.range(1), SMALL) == {name: name for name in ml.MODEL_NAMES}


def test_unseen_category_encodes_as_zeros(spark):
    train = spark.createDataFrame(
        [(1.0, 2.0, 2000, "A", "maison", "11"), (2.0, 3.0, 2001, "B", "appartement", "24")],
        "conso_dpe_kwh double, surface_habitable double, annee_construction int, "
        "etiquette_dpe string, type_batiment string, code_region string",
    )
    rows = spark.createDataFrame(
        [(1, 5.0, 6.0, 1990, "H", "immeuble", None)],
        "dwelling_id long, conso_dpe_kwh double, surface_habitable double, annee_construction int, "
        "etiquette_dpe string, type_batiment string, code_region string",
    )
    got = ml.encode_features(train, rows).first()["features"]
    assert got == [5.0, 6.0, 1990.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_loaded_model_predicts_exactly_as_fitted(spark, rows, tmp_path):
    from pyspark.ml import PipelineModel

    split = ml.prepared_split(rows, SMALL)
    model = ml.fit(split.where(~F.col("is_test")), "RandomForest", SMALL)
    path = str(tmp_path / "forest")
    model.write().save(path)
    test = split.where("is_test")
    before = ml.raw_predict(model, test).select("numero_dpe", "annee_enedis", "prediction")
    after = ml.raw_predict(PipelineModel.load(path), test).select("numero_dpe", "annee_enedis", "prediction")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_boosting_beats_the_training_mean(rows):
    split = ml.prepared_split(rows, SMALL)
    train = split.where(~F.col("is_test"))
    model = ml.fit(train, "GradientBoosting", SMALL)
    scored = ml.raw_predict(model, train)
    mean = train.agg(F.avg("conso_reelle_kwh")).first()[0]
    mse_model = scored.agg(F.avg((F.col("conso_reelle_kwh") - F.col("prediction")) ** 2)).first()[0]
    mse_mean = train.agg(F.avg((F.col("conso_reelle_kwh") - F.lit(mean)) ** 2)).first()[0]
    assert mse_model < mse_mean
