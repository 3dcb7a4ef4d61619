"""Model jobs: training, the stored bundle, and scoring the dwelling stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgap.operators import features, ml
from wattgap.plans.dashboard import analysed, linked
from wattgap.sources.files import write_table
from wattgap.sources.storage import input_tag, shared_path, stage_path
from wattgap.sources.tables import read_table


def model_location(spark: SparkSession, base_dir: str) -> str:
    """Where the bundle trained on ``base_dir`` is kept between runs."""
    return shared_path(spark, "models", input_tag(base_dir))


def dwellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dwellings to score."""
    return read_table(spark, base_dir, "dwellings_to_score")


def notebook_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid linked rows inside their 1st-99th percentile bands (notebook preset rows)."""
    return features.trim_quantile_band(features.valid_pairs(linked(spark, base_dir)))


def training_frame(spark, base_dir):
    """The app-preset training table: ids, six features, target; no missing feature."""
    return ml.training_frame(analysed(spark, base_dir))


def split_train_test(spark, base_dir):
    """The training table with a reproducible ~20 % test flag."""
    return ml.split_train_test(ml.training_frame(analysed(spark, base_dir)))


def baseline_metrics(spark, base_dir):
    """Error of the certificate estimate as the prediction, on the test rows."""
    test = split_train_test(spark, base_dir).where(F.col("is_test"))
    return ml.baseline_metrics(test)


def encode_features(spark, base_dir):
    """Every dwelling to score encoded with categories learned from the training table."""
    train = ml.training_frame(analysed(spark, base_dir))
    out = ml.encode_features(train, dwellings(spark, base_dir))
    return out.select("dwelling_id", "features")


def _fit_and_score(spark, base_dir, name: str) -> DataFrame:
    split = ml.prepared_split(analysed(spark, base_dir), ml.APP)
    model = ml.fit(split.where(~F.col("is_test")), name, ml.APP)
    scored = ml.raw_predict(model, split.where(F.col("is_test")))
    return scored.select("numero_dpe", "annee_enedis", "conso_reelle_kwh", "prediction")


def fit_linear(spark, base_dir):
    """Least-squares predictions for the test rows."""
    return _fit_and_score(spark, base_dir, "LinearRegression")


def fit_forest(spark, base_dir):
    """Random-forest (200 trees) predictions for the test rows."""
    return _fit_and_score(spark, base_dir, "RandomForest")


def fit_boosted(spark, base_dir):
    """Gradient-boosting (200 rounds, depth 3) predictions for the test rows."""
    return _fit_and_score(spark, base_dir, "GradientBoosting")


def model_leaderboard(spark, base_dir):
    """Notebook preset: test metrics of each model next to the certificate baseline."""
    return ml.leaderboard(notebook_rows(spark, base_dir), ml.NOTEBOOK).table


def feature_importances(spark, base_dir):
    """Top 15 encoded features of the winning tree model (none for a linear winner).

    The winner is stored under a digest of the rows that it was trained on,
    and trained only if none is stored for the same rows.
    """
    rows = notebook_rows(spark, base_dir)
    frame = ml.training_frame(rows, ml.NOTEBOOK)
    row = F.xxhash64(*frame.columns)
    digest = frame.agg(F.count("*"), F.bit_xor(row), F.sum(row % 1_000_003)).first()
    location = shared_path(spark, "winners", "-".join(map(str, digest)))
    ml.load_or_train(spark, location, lambda: rows, ml.NOTEBOOK)
    model, _, categorical = ml.load_model(spark, location)
    return ml.feature_importances(spark, model, categorical)


def model_error_by_class(spark, base_dir):
    """Per energy class, whether regression predicts unseen rows better than the certificate does."""
    return ml.error_by_class(training_frame(spark, base_dir), "LinearRegression")


_BUNDLE_COLUMNS = [
    "best_model_name", "features", "model_MAE_kWh", "model_RMSE_kWh", "model_R2",
    "baseline_MAE_kWh", "baseline_RMSE_kWh", "n_train", "n_test",
]


def train_and_save_model(spark, base_dir):
    """Train the app preset and store a new bundle in this run's folder."""
    location = stage_path(spark, input_tag(base_dir), "model")
    return ml.train_and_save(analysed(spark, base_dir), location, ml.APP).select(*_BUNDLE_COLUMNS)


def load_or_train(spark, base_dir):
    """Metadata of the stored model bundle, trained and stored first if none exists."""
    location = model_location(spark, base_dir)
    meta = ml.load_or_train(spark, location, lambda: analysed(spark, base_dir), ml.APP)
    return meta.select(*_BUNDLE_COLUMNS)


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dwelling to score with the stored model's prediction."""
    location = model_location(spark, base_dir)
    ml.load_or_train(spark, location, lambda: analysed(spark, base_dir), ml.APP)
    return ml.scored_dwellings(spark, location, dwellings(spark, base_dir))


def predict_consumption(spark, base_dir):
    """Predicted yearly consumption of every dwelling to score, never below zero."""
    return _scored(spark, base_dir).select("dwelling_id", "prediction")


def prediction_gap_and_bill(spark, base_dir):
    """Per dwelling: prediction, its gap to the estimate in kWh and %, and the yearly bill."""
    return ml.prediction_gap_and_bill(_scored(spark, base_dir))


def score_dwelling_stock(spark, base_dir, out: str | None = None):
    """Score every dwelling and write predictions, gaps and bills."""
    out = out or stage_path(spark, input_tag(base_dir), "scored_dwellings")
    write_table(prediction_gap_and_bill(spark, base_dir), out)
    return spark.read.parquet(out)


def predicted_gap_by_class(spark, base_dir):
    """Per class of the scored stock: mean prediction against mean estimate."""
    return ml.predicted_gap_by_class(ml.prediction_gap_and_bill(_scored(spark, base_dir), keep=["etiquette_dpe"]))
