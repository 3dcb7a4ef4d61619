"""Readers for the raw inputs with declared schemas.

Every reader declares its schema instead of inferring one, so postcodes and
town codes keep their leading zeros. Parquet scans read only the columns a
query uses and receive its filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from wattgap import schemas
from wattgap.functions.numbers import nan_to_null
from wattgap.functions.text import null_missing_tokens


class MissingColumnError(ValueError):
    """A required column is absent from an input."""


def require_columns(columns: Iterable[str], required: Iterable[str], what: str = "input") -> None:
    """Raise if any required column is absent."""
    present = set(columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s): {', '.join(missing)}")


def table_path(base_dir: str, name: str) -> str:
    """The Parquet location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, base_dir: str, name: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read one Parquet table of ``base_dir`` with its declared schema.

    Required columns are checked against the file footer; a column declared
    but absent from the file reads as NULL.
    """
    path = table_path(base_dir, name)
    required = tuple(required)
    if required:
        require_columns(spark.read.parquet(path).columns, required, name)
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: absent fields NULL, missing tokens NULL.

    Text equal to a missing-value token becomes NULL, NaN in double columns
    becomes NULL; everything else is kept byte for byte.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name).cast(field.dataType) if not isinstance(
                field.dataType, StringType
            ) else F.col(field.name)
        else:
            col = F.lit(None).cast(field.dataType)
        if isinstance(field.dataType, StringType):
            col = null_missing_tokens(col)
        elif isinstance(field.dataType, DoubleType):
            col = nan_to_null(col)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def ingest_meter_export(raw: DataFrame) -> DataFrame:
    """Typed meter stage table: the declared columns, missing tokens as NULL."""
    require_columns(raw.columns, schemas.METER_REQUIRED, "meter export")
    return conform_to_schema(raw, schemas.METER)


def ingest_certificates(raw: DataFrame) -> DataFrame:
    """Typed certificate stage table; absent fields NULL, dates still text."""
    require_columns(raw.columns, schemas.CERTIFICATE_REQUIRED, "certificate records")
    return conform_to_schema(raw, schemas.CERTIFICATES)


def load_linked_table(raw: DataFrame) -> DataFrame:
    """The published linked table, lightly coerced; no row is dropped.

    The pairing years, construction year and surface are made numeric (text
    that is not a number becomes NULL) and NaN becomes NULL in every double.
    """
    numeric = {
        "annee_enedis": "int",
        "annee_dpe_matched": "int",
        "annee_construction": "int",
        "surface_habitable": "double",
    }
    cols = []
    for field in raw.schema.fields:
        col = F.col(field.name)
        if field.name in numeric:
            kind = numeric[field.name]
            if isinstance(field.dataType, StringType):
                col = F.when(
                    col.rlike(r"^\s*-?[0-9]+(\.[0-9]+)?\s*$"),
                    F.trim(col).try_cast("double"),
                )
                col = F.bround(col, 0).try_cast(kind) if kind == "int" else col
            else:
                col = col.try_cast(kind)
        if field.name in numeric and numeric[field.name] == "double" or isinstance(
            field.dataType, DoubleType
        ):
            col = nan_to_null(col)
        cols.append(col.alias(field.name))
    return raw.select(*cols)
