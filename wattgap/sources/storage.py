"""Where jobs keep what they write.

Stage tables, models and streaming progress live under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage that survives the
loss of an executor). Each process run gets its own sub-folder, and a job only
ever replaces a location that it wrote itself during the same run; locations
that came from elsewhere are never deleted.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Layout version of what outlives a run; a new version starts fresh stores
# when the way they are computed changes.
SHARED_LAYOUT = "v3"

_RUN_DIRS: dict[str, str] = {}
_WRITTEN: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local one is set only when none is."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    else:
        # Local sessions without a configured folder (tests, a laptop).
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattgap-checkpoints-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession) -> str:
    """A folder private to this process run, under the checkpoint root."""
    app = spark.sparkContext.applicationId
    if app not in _RUN_DIRS:
        _RUN_DIRS[app] = f"{checkpoint_root(spark)}/wattgap-run-{uuid.uuid4().hex[:12]}"
    return _RUN_DIRS[app]


def input_tag(base_dir: str) -> str:
    """A short stable name for an input folder, to key what is stored for it."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]


def stage_path(spark: SparkSession, *parts: str) -> str:
    """A location for a stage output of this run."""
    return "/".join([run_dir(spark), *parts])


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A location that outlives the run (appended tables, stored models)."""
    return "/".join([checkpoint_root(spark), "wattgap-shared", SHARED_LAYOUT, *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a location exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def completed_writes(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write was finished."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getParent().toString() for status in fs.globStatus(hpath) or [])


def claim_for_overwrite(spark: SparkSession, path: str) -> None:
    """Allow an overwrite only of a fresh location or one this run wrote."""
    if path in _WRITTEN or not path_exists(spark, path):
        _WRITTEN.add(path)
        return
    raise FileExistsError(
        f"{path} exists and was not written by this run; choose a new location"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder once and read it from there.

    Used for small intermediate tables that several branches of a plan read:
    they are computed once, and the stored copy survives executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a stage output of this run and read it back.

    Unlike a checkpoint, the copy is planned with its true size, so a small
    table is sent to all tasks of a join instead of shuffling the other side.
    """
    path = stage_path(df.sparkSession, f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
