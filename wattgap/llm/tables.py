"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from wattgap.sources.storage import stage_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Several branches can then read the result without computing it again, the
    lineage is cut, and the copy outlives the executors that wrote it.
    """
    path = stage_path(df.sparkSession, f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
