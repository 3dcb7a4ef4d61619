"""File sources and sinks: CSV exports, downloaded JSON pages, stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StringType, StructField, StructType

from wattgap import schemas
from wattgap.sources.storage import claim_for_overwrite
from wattgap.sources.tables import conform_to_schema

#: How a NULL is written in our own CSV exports.
NULL_TEXT = "\\N"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    lower_headers: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read a headed CSV export by header name, every value as text first.

    Columns are matched by header name (optionally lower-cased), then cast to
    the declared schema; missing-value tokens become NULL and unparseable
    numbers NULL. Quotes are doubled inside quoted fields. ``multi_line``
    allows line breaks inside them, but then each file is read by one task.
    """
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    if lower_headers:
        raw = raw.toDF(*[c.lower() for c in raw.columns])
    typed = []
    for field in schema.fields:
        if field.name in raw.columns and not isinstance(field.dataType, StringType):
            text = F.trim(F.col(field.name))
            value = text.try_cast(field.dataType)
            if isinstance(field.dataType, IntegralType):  # whole numbers may be written as 1975.0
                value = F.coalesce(value, F.bround(text.try_cast("double"), 0).try_cast(field.dataType))
            typed.append(value.alias(field.name))
        elif field.name in raw.columns:
            typed.append(F.col(field.name))
    return conform_to_schema(raw.select(*typed), schema)


def read_certificate_pages(spark: SparkSession, path: str) -> DataFrame:
    """Stack downloaded certificate pages ``{"results": [...], "next": ...}``.

    Each page's ``results`` records become rows; fields absent from a record
    are NULL. Numbers are read as declared, dates stay text.
    """
    record = StructType([StructField(f.name, f.dataType) for f in schemas.CERTIFICATES.fields])
    page = StructType(
        [StructField("results", ArrayType(record)), StructField("next", StringType())]
    )
    pages = spark.read.schema(page).option("multiLine", True).json(path)
    return conform_to_schema(pages.select(F.inline("results")), schemas.CERTIFICATES)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a stage output, replacing what this run wrote there before.

    Parquet by default; ``fmt="csv"`` writes UTF-8 CSV with a header row and
    no index column, and NULL as ``\\N`` to keep it apart from an empty text. A
    location that exists but was not written by this run
    is never replaced.
    """
    spark = df.sparkSession
    claim_for_overwrite(spark, path)
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(
            header=True, encoding="UTF-8", escape='"', nullValue=NULL_TEXT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(path)
    else:
        writer.format(fmt).save(path)


def read_back(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stage output with its declared schema."""
    if fmt == "csv":  # written by write_table: every text is meant as it stands
        return spark.read.schema(schema).options(
            header=True, encoding="UTF-8", escape='"', nullValue=NULL_TEXT, multiLine=True
        ).csv(path)
    return spark.read.schema(schema).format(fmt).load(path)
