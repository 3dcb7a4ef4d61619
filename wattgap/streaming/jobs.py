"""Incremental jobs over arriving meter rows and certificate records.

Both jobs read their input as a Structured Streaming file source whose
progress is checkpointed, so a restart resumes after the last committed
micro-batch. Each micro-batch is handled with ordinary DataFrame operations
inside ``foreachBatch``:

* geocoding appends only keys not stored yet (an anti-join against the
  store), so a replayed batch adds nothing;
* certificate versions are pre-aggregated per batch and written under the
  batch id; a batch whose output is already committed is skipped, and the
  per-certificate view merges the batches on read.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgap import schemas
from wattgap.functions.dates import strict_date
from wattgap.operators import geocoding, linkage, prepare
from wattgap.plans.linking import append_new_geocodes
from wattgap.sources.storage import completed_writes, input_tag, path_exists, shared_path
from wattgap.sources.tables import read_table, table_path


def file_stream(spark: SparkSession, schema, source: str, files_per_batch: int) -> DataFrame:
    """A Parquet file stream over a folder of files, or over a single file."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _run(writer, max_batches: int | None) -> None:
    """Run everything available, or stop once ``max_batches`` batches with data ran.

    Stopping may interrupt the batch after them; the next run resumes from
    the last committed batch.
    """
    if max_batches is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime="0 seconds").start()
        while query.isActive:
            ran = sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)
            if ran >= max_batches or query.exception() is not None:
                query.stop()
                break
            time.sleep(0.2)
    if query.exception() is not None:
        raise query.exception()


def geocode_stream(
    spark: SparkSession,
    source: str,
    gazetteer: DataFrame,
    store: str,
    checkpoint: str,
    files_per_batch: int = 64,
    max_batches: int | None = None,
) -> DataFrame:
    """Geocode each new meter key once as meter files arrive; return the store.

    With ``max_batches`` the run stops after that many micro-batches (a
    partial run that a later call resumes); otherwise everything available
    is processed.
    """
    index = geocoding.index_gazetteer(gazetteer, reusable=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keys = linkage.distinct_addresses(prepare.prepare_meter(batch))
        if path_exists(batch.sparkSession, store):
            done = batch.sparkSession.read.schema(schemas.GEOCODES).parquet(store)
            keys = keys.join(done.select("adresse_clean"), "adresse_clean", "left_anti")
        results = geocoding.geocode_addresses(keys, index).withColumn(
            "geocoded_at", F.current_timestamp()
        )
        append_new_geocodes(store, results)

    stream = file_stream(spark, schemas.METER, source, files_per_batch)
    _run(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint), max_batches)
    return spark.read.schema(schemas.GEOCODES).parquet(store)


def stream_geocode_new_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed geocoding of the meter table; one row per distinct key."""
    tag = input_tag(base_dir)
    store = shared_path(spark, "stream_geocodes", tag, "store")
    checkpoint = shared_path(spark, "stream_geocodes", tag, "progress")
    gazetteer = read_table(spark, base_dir, "gazetteer")
    stored = geocode_stream(spark, table_path(base_dir, "meter_readings"), gazetteer, store, checkpoint)
    return stored.select(*geocoding.OUTPUT_COLUMNS)


VERSION_COLUMNS = [f.name for f in schemas.CERTIFICATES.fields]


def certificate_version_stream(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    files_per_batch: int = 64,
    max_batches: int | None = None,
) -> DataFrame:
    """Track certificate versions as records arrive; return the merged view.

    With ``max_batches`` the run stops after that many micro-batches (a
    partial run that a later call resumes); otherwise everything available
    is processed.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A write that was cut short may leave files, so each attempt has its own folder.
        if completed_writes(batch.sparkSession, f"{store}/batch_id={batch_id}/attempt=*"):
            return
        out = f"{store}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        per_version = batch.groupBy(*VERSION_COLUMNS).agg(
            F.count(F.lit(1)).alias("n_received"),
            F.max(strict_date(F.col("date_derniere_modification_dpe"))).alias("last_modification"),
        )
        per_version.write.parquet(out)

    stream = file_stream(spark, schemas.CERTIFICATES, source, files_per_batch)
    _run(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint), max_batches)
    return certificate_versions(spark.read.parquet(*completed_writes(spark, f"{store}/batch_id=*/attempt=*")))


def certificate_versions(batches: DataFrame) -> DataFrame:
    """Merge per-batch version counts into one row per certificate number."""
    versions = batches.groupBy(*VERSION_COLUMNS).agg(
        F.sum("n_received").alias("n_received"), F.max("last_modification").alias("last_modification")
    )
    return (
        versions.groupBy("numero_dpe")
        .agg(
            F.sum("n_received").cast("bigint").alias("n_received"),
            F.count(F.lit(1)).alias("n_versions"),
            F.max("last_modification").alias("last_modification"),
        )
        .orderBy("numero_dpe")
    )


def stream_certificate_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed certificate records: arrivals, distinct versions and latest modification per number."""
    tag = input_tag(base_dir)
    store = shared_path(spark, "stream_versions", tag, "batches")
    checkpoint = shared_path(spark, "stream_versions", tag, "progress")
    return certificate_version_stream(spark, table_path(base_dir, "certificates"), store, checkpoint)
