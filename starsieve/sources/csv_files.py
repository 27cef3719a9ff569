"""Catalogue rows out of delivered CSV files, given as a file listing (path, ..., content).

Files differ in column order, extra columns and line ends, so that every file is read by its own
header. A file or line that doesn't fit is set aside with a reason instead of being bent into shape.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsieve.session import fresh_dir
from starsieve.sources.catalog import CATALOG_SCHEMA, MISSING

SPLITS = 100_000  # the numbers of so many file splits are sent to every task
CSV_FIELDS = [f for f in CATALOG_SCHEMA.fields if f.name != "loaded_at"]

# One field of a line: quoted (an unclosed quote takes the rest of the line), or up to the next comma.
FIELD = r'(?<=^|,)("(?:[^"]++|"")*+(?:"[^,]*+|$)|[^",][^,]*+|)(?=,|$)'
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _fields(line: Column) -> Column:
    """The fields of a line without their quotes."""
    unquote = lambda x: F.when(x.startswith('"'), F.replace(F.regexp_replace(x, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(x)
    return F.transform(F.regexp_extract_all(line, F.lit(FIELD), F.lit(1)), unquote)


def _typed(text: Column, dtype: T.DataType) -> Column:
    """The value of a field; null if it is no number of the column's type."""
    if isinstance(dtype, T.StringType):
        return text
    number = F.when(text.rlike(NUMBER), F.trim(text))
    if isinstance(dtype, T.DoubleType):
        return number.try_cast(dtype)
    exact = number.try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact).try_cast(dtype)


@dataclass
class CsvRows:
    """Typed rows (path, line_no, catalogue columns), lines set aside, and files set aside."""

    rows: DataFrame
    lines_aside: DataFrame
    files_aside: DataFrame


def read_csv_files(files: DataFrame) -> CsvRows:
    """Catalogue rows of CSV files given by their bytes, matched by header.

    Every non-blank line is kept or set aside once. A file that lacks a catalogue column is set aside
    whole, and so is one that is empty or not UTF-8. A line is set aside if it has more or fewer fields
    than the header, or a text where a number belongs. Lines end with LF or CRLF and are counted from 1,
    the header; blank ones count but give no row.
    """
    raw = F.col("content").cast("string")
    text = F.regexp_replace(F.when(F.is_valid_utf8(raw), raw), "^\ufeff", "")
    listed = files.select("path", F.split(text, "\r?\n").alias("_lines")).withColumn("_header", _fields(F.col("_lines")[0]))
    listed = listed.withColumn("_missing", F.coalesce(_missing_columns(), F.array(F.lit("content"))))
    lines = listed.where(F.size("_missing") == 0).select("path", "_header", F.posexplode("_lines").alias("_at", "line"))
    return _judged(lines.withColumn("line_no", (F.col("_at") + 1).cast("bigint")), listed)


def read_csv_folder(spark: SparkSession, folder: str, glob: str = "*.csv") -> CsvRows:
    """Catalogue rows of a folder of CSV files, as :func:`read_csv_files`, with each large file read by many tasks.

    Spark cuts a file into splits at line ends. A first scan counts each split's lines, which gives the
    number of its first line, and finds each file's header. Files without any line are not listed.
    """
    text = spark.read.option("pathGlobFilter", glob).text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"),
    )
    # The lines of a split are numbered without a gap.
    splits = text.groupBy("path", "_start").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"), F.min_by("line", "_id").alias("_top"), F.bool_and(F.is_valid_utf8("line")).alias("_valid"))
    path = fresh_dir(spark, "csv-splits")
    splits.write.parquet(path)
    before = Window.partitionBy("path").orderBy("_start")
    splits = spark.read.parquet(path).select(
        "path", "_start", "_first", F.bool_and("_valid").over(Window.partitionBy("path")).alias("_valid"),
        (F.sum("_n").over(before) - F.col("_n")).alias("_before"), F.first("_top").over(before).alias("_top"),
    )
    header = _fields(F.regexp_replace(F.when(F.col("_valid"), F.col("_top")), "^\ufeff", ""))
    splits = splits.withColumn("_header", header).withColumn("_missing", F.coalesce(_missing_columns(), F.array(F.lit("content"))))
    good = splits.where(F.size("_missing") == 0).select("path", "_start", "_first", "_before", "_header")
    lines = text.join(F.broadcast(good) if good.count() <= SPLITS else good, ["path", "_start"])
    return _judged(lines.withColumn("line_no", F.col("_before") + F.col("_id") - F.col("_first") + 1), splits.where("_before = 0"))


def _missing_columns() -> Column:
    return F.array_except(F.array(*[F.lit(f.name) for f in CSV_FIELDS]), "_header")


def _judged(lines: DataFrame, listed: DataFrame) -> CsvRows:
    """Sort numbered lines (path, line_no, line, _header) and listed files (path, _missing)."""
    lines = lines.where((F.col("line_no") > 1) & (F.trim("line") != "")).withColumn("_f", _fields(F.col("line")))
    value = lambda f: F.get("_f", F.array_position("_header", F.lit(f.name)).cast("int") - 1)
    present = lambda f: F.when(~value(f).isin(MISSING), value(f))
    raw = lines.select("path", "line_no", "line", (F.size("_f") != F.size("_header")).alias("_uneven"), *[present(f).alias(f"_{f.name}") for f in CSV_FIELDS])
    typed = raw.select("*", *[_typed(F.col(f"_{f.name}"), f.dataType).alias(f.name) for f in CSV_FIELDS])
    wrong = F.concat_ws(", ", *[F.when(F.col(f"_{f.name}").isNotNull() & F.col(f.name).isNull(), F.lit(f.name)) for f in CSV_FIELDS])
    reason = F.when(F.col("_uneven"), F.lit("number of fields")).when(wrong != "", F.concat(F.lit("not a number: "), wrong))
    judged = typed.withColumn("reason", reason)
    return CsvRows(
        judged.where("reason is null").select("path", "line_no", *[f.name for f in CSV_FIELDS]),
        judged.where("reason is not null").select("path", "line_no", "reason", "line"),
        listed.where(F.size("_missing") > 0).select("path", F.col("_missing").alias("missing_columns")),
    )
