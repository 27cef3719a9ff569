"""Column expressions shared by the operators. All are built-in Spark expressions (codegen'd)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fixed spectral class mapping: class text -> code.
CLASS_MAPPING = {"GALAXY": 0, "STAR": 1, "QSO": 2}
CLASS_NAMES = {code: name for name, code in CLASS_MAPPING.items()}

# The placeholder value the survey writes into a magnitude it could not measure.
SENTINEL = -9999.0
# Magnitude columns checked for the sentinel by default.
SENTINEL_FILTERS = ("u", "g", "z")
MAGNITUDES = ("u", "g", "r", "i", "z")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A float NaN becomes null; every other value is kept."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_missing(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """Null, or NaN for a float column."""
    c = col(c)
    if dtype is None or isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def normalize_zero(c: str | Column) -> Column:
    """-0.0 becomes 0.0 so that equal numbers group together."""
    return col(c) + F.lit(0.0)


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def with_nan_as_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN by null in the float columns (all of them by default), keeping column order."""
    targets = set(cols if cols is not None else float_columns(df))
    return df.select(*[nan_to_null(f.name).alias(f.name) if f.name in targets else F.col(f.name) for f in df.schema.fields])


def equals_sentinel(c: str | Column, sentinel: float = SENTINEL) -> Column:
    """True when the value equals the sentinel exactly; null and NaN give false."""
    return F.coalesce(col(c) == F.lit(sentinel), F.lit(False))


def any_sentinel(cols: list[str], sentinel: float = SENTINEL) -> Column:
    if not cols:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [equals_sentinel(c, sentinel) for c in cols])


def any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [is_missing(c) for c in cols])


def encode_class(c: str | Column = "class") -> Column:
    """Exact-text class code: GALAXY=0, STAR=1, QSO=2, anything else (or null) gives null."""
    expr = None
    for name, code in CLASS_MAPPING.items():
        expr = (F.when(col(c) == name, F.lit(code)) if expr is None else expr.when(col(c) == name, F.lit(code)))
    return expr.cast("int")


def decode_class(c: str | Column = "class_code") -> Column:
    """Inverse of :func:`encode_class`; unknown codes give null."""
    expr = None
    for code, name in CLASS_NAMES.items():
        expr = (F.when(col(c) == code, F.lit(name)) if expr is None else expr.when(col(c) == code, F.lit(name)))
    return expr


def is_known_class(c: str | Column = "class") -> Column:
    return F.coalesce(col(c).isin(*CLASS_MAPPING), F.lit(False))


def first_char(c: str | Column) -> Column:
    """First character of a string as stored; null for null or empty text."""
    return F.when(F.length(col(c)) > 0, F.substring(col(c), 1, 1))


# Last path segment of a cutout file: digits, then '.png' (case-sensitive).
ASSET_FILE_PATTERN = r"^(.*/)?([0-9]+)\.png$"


def asset_id_from_path(c: str | Column = "path") -> Column:
    """The asset ID of a well-named cutout file, or null for any other name."""
    digits = F.regexp_extract(col(c), ASSET_FILE_PATTERN, 2)
    return F.when(col(c).rlike(ASSET_FILE_PATTERN), digits.try_cast("bigint"))


# The 8-byte signature every PNG file starts with.
PNG_SIGNATURE = bytes([0x89, 0x50, 0x4E, 0x47, 0x0D, 0x0A, 0x1A, 0x0A])


def has_png_signature(c: str | Column = "content") -> Column:
    return F.coalesce(F.substring(col(c), 1, 8) == F.lit(PNG_SIGNATURE), F.lit(False))
