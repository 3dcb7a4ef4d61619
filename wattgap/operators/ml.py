"""Regression of measured consumption, with MLlib.

Two presets share the same operators:

* ``app``: the analysed rows, features certificate estimate, surface,
  construction year (numeric) and class, building type, region
  (categorical); 200 trees / 200 boosting rounds;
* ``notebook``: valid rows inside their 1-99 % bands, construction period as
  a fourth category; 150 trees / 150 rounds.

Numeric features enter unscaled; each category gets one indicator per value
seen in training (ascending text order) and an unseen value or NULL encodes
as all zeros. The split is a seeded hash of the row id, so it does not
depend on partitioning. The test rows also pick the winner, so the reported
metrics of the winner are optimistic.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from wattgap.operators.stats import regression_metrics
from wattgap.sources.storage import checkpoint_root, path_exists, stored
from wattgap.sources.tables import require_columns

TARGET = "conso_reelle_kwh"
IDS = ("numero_dpe", "annee_enedis")
NUMERIC = ("conso_dpe_kwh", "surface_habitable", "annee_construction")
NUMERIC_TYPES = {"conso_dpe_kwh": "double", "surface_habitable": "double", "annee_construction": "int"}
CATEGORICAL = ("etiquette_dpe", "type_batiment", "code_region")
MODEL_NAMES = ("LinearRegression", "RandomForest", "GradientBoosting")
PRICE_EUR_PER_KWH = 0.20


@dataclass(frozen=True)
class Preset:
    categorical: tuple[str, ...]
    trees: int
    rounds: int
    forest_depth: int = 12
    boosting_depth: int = 3
    learning_rate: float = 0.1
    seed: int = 0
    test_fraction: float = 0.2

    @property
    def features(self) -> tuple[str, ...]:
        return NUMERIC + self.categorical


APP = Preset(categorical=CATEGORICAL, trees=200, rounds=200)
NOTEBOOK = Preset(categorical=CATEGORICAL + ("periode_construction",), trees=150, rounds=150)


def training_frame(rows: DataFrame, preset: Preset = APP) -> DataFrame:
    """Ids, features and target; rows with a NULL feature are dropped."""
    require_columns(rows.columns, (*IDS, TARGET, *preset.features), "training rows")
    out = rows.select(
        *IDS,
        *[F.col(c).cast(NUMERIC_TYPES[c]).alias(c) for c in NUMERIC],
        *[F.col(c).cast("string").alias(c) for c in preset.categorical],
        F.col(TARGET).cast("double").alias(TARGET),
    )
    return out.dropna(subset=list(preset.features))


def split_train_test(df: DataFrame, seed: int = 0, test_fraction: float = 0.2) -> DataFrame:
    """Add ``is_test``: md5 of ``seed:numero_dpe:annee_enedis`` below the fraction.

    The first 8 hex digits of the hash, read as an unsigned 32-bit integer
    and divided by 2^32, are compared with the test fraction.
    """
    row_id = F.concat_ws(":", F.col("numero_dpe"), F.col("annee_enedis").cast("string"))
    digest = F.md5(F.concat(F.lit(f"{seed}:"), row_id))
    unit = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(2**32)
    return df.withColumn("is_test", F.coalesce(unit < test_fraction, F.lit(False)))


def encoder_stages(categorical: Sequence[str], numeric: Sequence[str] = NUMERIC) -> list:
    """Indexer, one-hot encoder and assembler for the given features."""
    idx = [c + "_idx" for c in categorical]
    vec = [c + "_vec" for c in categorical]
    return [
        StringIndexer(
            inputCols=list(categorical), outputCols=idx, stringOrderType="alphabetAsc", handleInvalid="keep"
        ),
        # The indexer's last index is its "unseen" bucket; dropping the last
        # slot makes an unseen value (or NULL) encode as all zeros.
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True, handleInvalid="error"),
        VectorAssembler(inputCols=[*numeric, *vec], outputCol="features", handleInvalid="keep"),
    ]


def feature_names(model: PipelineModel, categorical: Sequence[str], numeric: Sequence[str] = NUMERIC) -> list[str]:
    """Encoded feature names: numeric columns, then ``column=value`` indicators."""
    indexer = model.stages[0]
    names = list(numeric)
    for col, labels in zip(categorical, indexer.labelsArray):
        names += [f"{col}={label}" for label in labels]
    return names


def numeric_missing(numeric: Sequence[str] = NUMERIC):
    """True when any numeric feature is NULL."""
    cond = F.lit(False)
    for c in numeric:
        cond = cond | F.col(c).isNull()
    return cond


def encode_features(train: DataFrame, rows: DataFrame, categorical: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Encode ``rows`` with categories learned from ``train``; NULL numeric gives NULL."""
    encoder = Pipeline(stages=encoder_stages(categorical)).fit(train)
    out = encoder.transform(rows)
    return out.withColumn(
        "features", F.when(~numeric_missing(), vector_to_array("features").cast(ArrayType(DoubleType())))
    )


def regressor(name: str, preset: Preset):
    """The named MLlib regressor configured from the preset."""
    common = {"featuresCol": "features", "labelCol": TARGET, "predictionCol": "prediction"}
    if name == "LinearRegression":
        return LinearRegression(regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=False, **common)
    if name == "RandomForest":
        return RandomForestRegressor(
            numTrees=preset.trees, featureSubsetStrategy="all", maxDepth=preset.forest_depth,
            bootstrap=True, subsamplingRate=1.0, seed=preset.seed,
            # Keeps each row's tree node between levels: same model, fewer passes.
            cacheNodeIds=True, checkpointInterval=10, **common,
        )
    if name == "GradientBoosting":
        return GBTRegressor(
            maxIter=preset.rounds, maxDepth=preset.boosting_depth, stepSize=preset.learning_rate,
            lossType="squared", subsamplingRate=1.0, featureSubsetStrategy="all", seed=preset.seed,
            checkpointInterval=10, **common,
        )
    raise ValueError(f"unknown model {name}")


def fit(train: DataFrame, name: str, preset: Preset = APP) -> PipelineModel:
    """Encoding learned on ``train`` followed by the named regressor."""
    return Pipeline(stages=[*encoder_stages(preset.categorical), regressor(name, preset)]).fit(train)


def predict(model: PipelineModel, rows: DataFrame, numeric: Sequence[str] = NUMERIC) -> DataFrame:
    """Model output, NULL when a numeric feature is missing, never below 0."""
    out = model.transform(rows)
    p = F.col("prediction")
    return out.withColumn("prediction", F.when(~numeric_missing(numeric) & ~F.isnan(p), F.greatest(p, F.lit(0.0))))


def raw_predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Model output as is (for test-set evaluation, no clamping)."""
    return model.transform(rows)


def prepared_split(rows: DataFrame, preset: Preset) -> DataFrame:
    """Training frame with ``is_test``, checkpointed once for all fits.

    However the input is stored, every core gets an equal share of the rows, in
    a fixed order, so that the same rows give the same models. In this order
    neighbours mostly reach the same tree nodes, whose statistics then stay in
    the processor's cache: a forest trains about a third faster.
    """
    checkpoint_root(rows.sparkSession)
    split = split_train_test(training_frame(rows, preset), preset.seed, preset.test_fraction)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    spread = split.repartition(cores, *split.columns)
    return spread.sortWithinPartitions(*preset.categorical, *NUMERIC, TARGET, *IDS).checkpoint(eager=True)


def baseline_metrics(test: DataFrame) -> DataFrame:
    """Error of predicting the certificate estimate itself."""
    return regression_metrics(test, TARGET, "conso_dpe_kwh", "n_test")


def fit_all(train: DataFrame, preset: Preset) -> dict[str, PipelineModel]:
    """Every kind of model fitted on ``train``, all at the same time.

    Boosting runs hundreds of short jobs one after another, which leave cores
    idle between them; the forest's tasks use these.
    """
    jobs = [inheritable_thread_target(train.sparkSession)(partial(fit, train, name, preset)) for name in MODEL_NAMES]
    with ThreadPool(len(jobs)) as pool:
        return dict(zip(MODEL_NAMES, pool.map(lambda job: job(), jobs, chunksize=1)))


@dataclass
class Leaderboard:
    table: DataFrame
    models: dict[str, PipelineModel]
    winner: str
    metrics: dict[str, dict[str, float]]
    baseline: dict[str, float]
    n_train: int
    n_test: int


def leaderboard(rows: DataFrame, preset: Preset) -> Leaderboard:
    """Fit every model on one split; lowest test MAE wins (ties to the earlier).

    The baseline row (certificate estimate as the prediction) is listed but
    never wins. Only small per-model metric rows reach the driver.
    """
    split = prepared_split(rows, preset)
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    spark = rows.sparkSession
    models, metrics = fit_all(train, preset), {}
    for name in MODEL_NAMES:
        m = regression_metrics(raw_predict(models[name], test), TARGET, "prediction").first()
        metrics[name] = {"mae": m["mae"], "rmse": m["rmse"], "r2": m["r2"]}
    b = baseline_metrics(test).first()
    counts = split.agg(F.count_if(~F.col("is_test")).alias("tr"), F.count_if("is_test").alias("te")).first()
    ranked = [n for n in MODEL_NAMES if metrics[n]["mae"] is not None]
    winner = min(ranked, key=lambda n: (metrics[n]["mae"], MODEL_NAMES.index(n))) if ranked else MODEL_NAMES[0]
    schema = StructType(
        [
            StructField("model", StringType()),
            StructField("mae", DoubleType()),
            StructField("rmse", DoubleType()),
            StructField("r2", DoubleType()),
            StructField("n_train", LongType()),
            StructField("n_test", LongType()),
            StructField("is_best", BooleanType()),
        ]
    )
    data = [
        (n, metrics[n]["mae"], metrics[n]["rmse"], metrics[n]["r2"], counts["tr"], counts["te"], n == winner)
        for n in MODEL_NAMES
    ]
    data.append(("baseline", b["mae"], b["rmse"], b["r2"], counts["tr"], counts["te"], False))
    return Leaderboard(
        table=spark.createDataFrame(data, schema),
        models=models,
        winner=winner,
        metrics=metrics,
        baseline={"mae": b["mae"], "rmse": b["rmse"]},
        n_train=counts["tr"],
        n_test=counts["te"],
    )


def feature_importances(spark: SparkSession, model: PipelineModel, categorical: Sequence[str], k: int = 15) -> DataFrame:
    """Top k encoded features of a tree model; none for a linear one."""
    schema = StructType([StructField("feature", StringType()), StructField("importance", DoubleType())])
    importances = getattr(model.stages[-1], "featureImportances", None)
    weights = importances.toArray().tolist() if importances is not None else []
    ranked = sorted(zip(feature_names(model, categorical), weights), key=lambda p: (-p[1], p[0]))[:k]
    return spark.createDataFrame([(n, float(w)) for n, w in ranked], schema)


BUNDLE_SCHEMA = StructType(
    [
        StructField("best_model_name", StringType()),
        StructField("features", ArrayType(StringType())),
        StructField("model_MAE_kWh", DoubleType()),
        StructField("model_RMSE_kWh", DoubleType()),
        StructField("model_R2", DoubleType()),
        StructField("baseline_MAE_kWh", DoubleType()),
        StructField("baseline_RMSE_kWh", DoubleType()),
        StructField("n_train", LongType()),
        StructField("n_test", LongType()),
        StructField("model_path", StringType()),
        StructField("categorical", StringType()),
    ]
)


def train_and_save(rows: DataFrame, location: str, preset: Preset = APP) -> DataFrame:
    """Fit all models, store the winner (encoding included) and its metadata.

    The model goes to a fresh sub-folder; the metadata row, written last,
    marks the bundle complete, so an interrupted run leaves no half bundle.
    """
    board = leaderboard(rows, preset)
    spark = rows.sparkSession
    model_path = f"{location}/model-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    board.models[board.winner].write().save(model_path)
    m = board.metrics[board.winner]
    meta = spark.createDataFrame(
        [
            (
                board.winner, list(preset.features), m["mae"], m["rmse"], m["r2"],
                board.baseline["mae"], board.baseline["rmse"], board.n_train, board.n_test,
                model_path, json.dumps(list(preset.categorical)),
            )
        ],
        BUNDLE_SCHEMA,
    )
    meta.coalesce(1).write.mode("append").parquet(f"{location}/meta")
    bundles = spark.read.schema(BUNDLE_SCHEMA).parquet(f"{location}/meta")
    return bundles.where(F.col("model_path") == model_path)


def bundle_metadata(spark: SparkSession, location: str) -> DataFrame:
    """The stored bundle's metadata row (the first complete bundle stored)."""
    meta = spark.read.schema(BUNDLE_SCHEMA).parquet(f"{location}/meta")
    return meta.orderBy("model_path").limit(1)


def load_or_train(spark: SparkSession, location: str, rows_fn, preset: Preset = APP) -> DataFrame:
    """Load the stored bundle's metadata; train and store one first if none."""
    meta = f"{location}/meta"
    # A write that was cut short leaves the folder without a row.
    if not path_exists(spark, meta) or spark.read.schema(BUNDLE_SCHEMA).parquet(meta).isEmpty():
        train_and_save(rows_fn(), location, preset)
    return bundle_metadata(spark, location)


def load_model(spark: SparkSession, location: str) -> tuple[PipelineModel, list[str], list[str]]:
    """The stored pipeline model, its feature list and its categorical features."""
    meta = bundle_metadata(spark, location).first()
    return PipelineModel.load(meta["model_path"]), list(meta["features"]), json.loads(meta["categorical"])


def align_features(rows: DataFrame, features: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Rows with every stored feature: missing ones as NULL, categories as text."""
    present = set(rows.columns)
    cols = []
    for f in features:
        kind = "string" if f in categorical else NUMERIC_TYPES.get(f, "double")
        col = F.col(f) if f in present else F.lit(None)
        cols.append(col.cast(kind).alias(f))
    keep = [c for c in rows.columns if c not in features]
    return rows.select(*keep, *cols)


def scored_dwellings(spark: SparkSession, location: str, dwellings: DataFrame) -> DataFrame:
    """Every dwelling with the stored model's ``prediction``, never below zero, next to its own columns."""
    model, features, categorical = load_model(spark, location)
    numeric = [f for f in features if f not in categorical]
    return predict(model, align_features(dwellings, features, categorical), numeric)


def predict_consumption(spark: SparkSession, location: str, dwellings: DataFrame) -> DataFrame:
    """Stored model applied to every dwelling: (dwelling_id, prediction >= 0)."""
    return scored_dwellings(spark, location, dwellings).select("dwelling_id", "prediction")


def prediction_gap_and_bill(scored: DataFrame, price: float = PRICE_EUR_PER_KWH, keep: Sequence[str] = ()) -> DataFrame:
    """Predicted gap to the estimate (kWh and %) and the yearly bill; columns named in ``keep`` stay."""
    est = F.col("conso_dpe_kwh")
    gap = F.col("prediction") - est
    return scored.select(
        "dwelling_id",
        "conso_dpe_kwh",
        "prediction",
        F.when(est > 0, gap).alias("ecart_kwh"),
        F.when(est > 0, gap / est * 100).alias("ecart_pct"),
        (F.col("prediction") * price).alias("facture_eur"),
        *keep,
    )


def predicted_gap_by_class(gaps: DataFrame) -> DataFrame:
    """Per ``etiquette_dpe`` of the scored stock: mean prediction against mean estimate."""
    has = F.col("prediction").isNotNull()
    return (
        gaps.where(F.col("etiquette_dpe").isNotNull())
        .groupBy("etiquette_dpe")
        .agg(
            F.count("prediction").alias("n"),
            F.avg("prediction").alias("prediction_moy"),
            F.avg(F.when(has, F.col("conso_dpe_kwh"))).alias("conso_dpe_moy"),
            F.avg(F.when(has, F.col("ecart_kwh"))).alias("ecart_moy"),
        )
        .orderBy("etiquette_dpe")
    )


def error_by_class(frame: DataFrame, name: str, preset: Preset = APP, parts: int = 5) -> DataFrame:
    """Per energy class, the mean absolute error of the certificate and of a model that hasn't seen the row.

    ``frame`` is a :func:`training_frame`. Certificates are dealt into
    ``parts`` by a hash, and each part is predicted by a model fitted on the
    others.
    """
    dealt = F.pmod(F.xxhash64("numero_dpe"), F.lit(parts)).cast("int")
    rows = stored(frame.withColumn("_part", F.coalesce(dealt, F.lit(0))), "dealt-rows")
    scored = [
        raw_predict(fit(rows.where(F.col("_part") != i), name, preset), rows.where(F.col("_part") == i)).select(
            "etiquette_dpe", TARGET, "conso_dpe_kwh", "prediction"
        )
        for i in range(parts) if not rows.where(F.col("_part") == i).isEmpty()
    ]
    error = lambda c: F.avg(F.abs(F.col(c) - F.col(TARGET)))
    union = reduce(DataFrame.union, scored) if scored else rows.withColumn("prediction", F.lit(0.0))
    errors = union.groupBy("etiquette_dpe").agg(
        F.count("*").alias("n"), error("conso_dpe_kwh").alias("mae_dpe_kwh"), error("prediction").alias("mae_modele_kwh")
    )
    return errors.withColumn("modele_meilleur", F.col("mae_modele_kwh") < F.col("mae_dpe_kwh")).orderBy("etiquette_dpe")
