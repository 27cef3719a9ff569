"""Catalogue scans with a declared schema.

The catalogue is read with an explicit schema, never inferred: a file with a missing or
mistyped column fails before any row is processed, and float NaN becomes null on entry.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsieve.functions.columns import with_nan_as_null

# Columns of the photometric and spectroscopic catalogue, in delivery order.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("obj_ID", T.LongType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("delta", T.DoubleType()),
        T.StructField("u", T.DoubleType()),
        T.StructField("g", T.DoubleType()),
        T.StructField("r", T.DoubleType()),
        T.StructField("i", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("run_ID", T.IntegerType()),
        T.StructField("rerun_ID", T.IntegerType()),
        T.StructField("cam_col", T.IntegerType()),
        T.StructField("field_ID", T.IntegerType()),
        T.StructField("spec_obj_ID", T.DecimalType(20, 0)),
        T.StructField("class", T.StringType()),
        T.StructField("redshift", T.DoubleType()),
        T.StructField("plate", T.IntegerType()),
        T.StructField("MJD", T.IntegerType()),
        T.StructField("fiber_ID", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
# Texts that stand for a missing value in delivered CSV files.
MISSING = ["", "NA", "N/A", "NaN", "nan", "NULL", "null"]
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]
CATALOG_FLOATS = ["alpha", "delta", "u", "g", "r", "i", "z", "redshift"]

# Identifier and technical columns that carry no signal about redshift.
TECHNICAL_COLUMNS = ["obj_ID", "spec_obj_ID", "run_ID", "rerun_ID", "cam_col", "field_ID", "plate", "MJD", "fiber_ID"]


class SchemaMismatch(ValueError):
    """The stored files do not carry a declared column, or carry it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"column {f.name} is {found[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read files with a declared schema after checking the stored schema against it.

    The footer of every Parquet or ORC file is compared first, several at a time, so that a missing
    or mistyped column in any file raises instead of silently reading nulls. CSV columns are matched
    by the header; the load time may be absent and is null then, and a value of another type raises.
    """
    if fmt in ("parquet", "orc"):
        found = spark.read.format(fmt).load(path)
        check_schema(found.schema, schema)
        files = found.inputFiles()
        if len(files) > 1:
            with ThreadPoolExecutor(16) as pool:
                for stored in pool.map(lambda f: spark.read.format(fmt).load(unquote(f)).schema, files):
                    check_schema(stored, schema)
        return spark.read.format(fmt).schema(schema).load(path)
    if fmt == "csv":
        text = spark.read.option("header", True).option("enforceSchema", False).csv(path)
        missing = [f.name for f in schema.fields if f.name not in text.columns and f.name != "loaded_at"]
        if missing:
            raise SchemaMismatch("; ".join(f"missing column {c}" for c in missing))
        value = lambda f: F.when(~F.col(f.name).isin(MISSING), F.col(f.name)) if f.name in text.columns else F.lit(None)
        return text.select(*[value(f).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.format(fmt).schema(schema).load(path)


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet", nan_as_null: bool = True) -> DataFrame:
    """Every delivered catalogue row, typed by :data:`CATALOG_SCHEMA`; NaN becomes null."""
    df = read_with_schema(spark, path, CATALOG_SCHEMA, fmt)
    return with_nan_as_null(df, CATALOG_FLOATS) if nan_as_null else df


def read_catalog_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every delivered catalogue row exactly as stored (NaN kept)."""
    return read_catalog(spark, path, fmt, nan_as_null=False)
