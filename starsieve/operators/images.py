"""Image-collection jobs over a file-listing table (path, modificationTime, length, content).

Every image is decoded and processed by a NumPy kernel inside ``mapInArrow`` on the executor that
holds it, so pixels never cross a shuffle. Only small per-image results (statistics, regions,
windows) are aggregated by Spark. When several usable files claim one asset ID, the latest
(modificationTime, path) wins. Shared IDs are found from the paths alone, and only the files that
share one are decoded beforehand to see which of them can win.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsieve.functions import pixels
from starsieve.functions import png
from starsieve.functions.columns import asset_id_from_path, has_png_signature
from starsieve.functions.ranking import with_global_position
from starsieve.session import ship_package, work_dir

FILE_COLUMNS = ["path", "modificationTime", "length", "content"]


# Output of a kernel is handed on once it holds about this many bytes, whatever the batch size.
PIECE_BYTES = 32 << 20


def _n_bytes(value) -> int:
    return getattr(value, "nbytes", None) or (len(value) if isinstance(value, bytes) else 64)


def _kernel(fn: Callable[[dict], list[dict]], out_schema: T.StructType, passthrough: tuple[str, ...] = ()):
    """Wrap a per-file function into a mapInArrow function.

    ``fn`` receives the other columns of one file as a dict and returns a list of output rows (dicts). Pass-through
    columns are copied from the input row to each of its output rows without conversion.
    """
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(out_schema)

        def piece(cols: dict, out: dict, take: list[int]) -> pa.RecordBatch:
            idx = pa.array(take, type=pa.int64())
            arrays = [cols[f.name].take(idx) if f.name in passthrough else pa.array(out[f.name], type=f.type) for f in arrow_schema]
            return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

        for batch in batches:
            cols = {name: batch.column(name) for name in batch.schema.names}
            out, take, held = {n: [] for n in names if n not in passthrough}, [], 0
            for k in range(batch.num_rows):
                for row in fn({name: cols[name][k].as_py() for name in cols if name not in passthrough}):
                    take.append(k)
                    for n in out:
                        out[n].append(row.get(n))
                        held += _n_bytes(row.get(n))
                if held >= PIECE_BYTES:
                    yield piece(cols, out, take)
                    out, take, held = {n: [] for n in out}, [], 0
            yield piece(cols, out, take)

    return run


def map_files(files: DataFrame, fn, out_schema: T.StructType, passthrough: tuple[str, ...] = ()) -> DataFrame:
    ship_package(files.sparkSession)
    return files.mapInArrow(_kernel(fn, out_schema, passthrough), out_schema)


def named(files: DataFrame) -> DataFrame:
    """Add asset_id: the digits of a well-named cutout file, null for any other name."""
    return files.withColumn("asset_id", asset_id_from_path("path"))


# --- probing and auditing ---------------------------------------------------------------------

PROBE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("n_channels", T.IntegerType()),
    ]
)


def _probe(row: dict) -> list[dict]:
    status, h, w, c = png.probe(row["content"])
    return [{"status": status, "height": h, "width": w, "n_channels": c}]


def probe_files(files: DataFrame) -> DataFrame:
    """(path, modificationTime, length, asset_id, status, height, width, n_channels) per file.

    status: empty, not_png, corrupt or ok (decodes completely as an 8-bit PNG).
    """
    schema = T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()), T.StructField("length", T.LongType())]
        + PROBE_SCHEMA.fields[1:]
    )
    probed = map_files(files.select("path", "modificationTime", "length", "content"), _probe, schema, ("path", "modificationTime", "length"))
    return named(probed)


def losing_paths(probed: DataFrame) -> DataFrame:
    """Usable, well-named files that lose their asset ID to a later (modificationTime, path)."""
    usable = probed.where((F.col("status") == png.OK) & F.col("asset_id").isNotNull())
    winners = usable.groupBy("asset_id").agg(
        F.max_by(F.col("path"), F.struct("modificationTime", "path")).alias("_winner"), F.count(F.lit(1)).alias("_n")
    )
    return usable.join(winners.where(F.col("_n") > 1), "asset_id").where(F.col("path") != F.col("_winner")).select("path")


# A list of at most this many IDs or paths is broadcast; a longer one is joined by a shuffle.
BROADCAST_ROWS = 500_000


def join_listed(files: DataFrame, small: DataFrame, key: str, how: str) -> DataFrame:
    """Join files with a stored list of keys; the files stay where they are if the list is short."""
    return files.join(F.broadcast(small) if small.count() <= BROADCAST_ROWS else small, key, how)


def of_assets(files: DataFrame, assets: DataFrame) -> DataFrame:
    """The files of the asset IDs in a stored table."""
    return join_listed(named(files), assets.select("asset_id").distinct(), "asset_id", "left_semi").select(*FILE_COLUMNS)


def usable_files(files: DataFrame) -> DataFrame:
    """Well-named files minus those losing their asset ID (undecodable files are dropped later)."""
    work_dir(files.sparkSession)
    mine = named(files).where(F.col("asset_id").isNotNull())
    shared = mine.groupBy("asset_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("asset_id").checkpoint()
    if shared.isEmpty():
        return mine
    rivals = probe_files(join_listed(mine, shared, "asset_id", "left_semi").select(*FILE_COLUMNS)).checkpoint()
    return join_listed(mine, losing_paths(rivals).checkpoint(), "path", "left_anti")


def file_audit(files: DataFrame) -> DataFrame:
    """Status per file (empty, not_png, corrupt, misnamed, duplicate, ok), counted with bytes.

    Of the well-named decodable files with the same bytes, the first path is the original.
    """
    schema = T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("length", T.LongType()), T.StructField("digest", T.BinaryType())]
        + PROBE_SCHEMA.fields[1:2]
    )
    hashed = files.select("path", "length", "content", F.unhex(F.sha2("content", 256)).alias("digest"))
    probed = named(map_files(hashed, _probe, schema, ("path", "length", "digest")))
    status = F.when((F.col("status") == png.OK) & F.col("asset_id").isNull(), F.lit("misnamed")).otherwise(F.col("status"))
    same = probed.groupBy(status.alias("status"), F.when(status == png.OK, F.col("digest")).alias("digest")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("length").alias("bytes"), F.min_by("length", "path").alias("first")
    )
    good = F.col("status") == png.OK
    counts = F.array(
        F.struct(F.col("status"), F.when(good, F.lit(1)).otherwise(F.col("n")).alias("n"), F.when(good, F.col("first")).otherwise(F.col("bytes")).alias("bytes")),
        F.struct(F.lit("duplicate").alias("status"), F.when(good, F.col("n") - 1).otherwise(0).alias("n"), (F.col("bytes") - F.col("first")).alias("bytes")),
    )
    rows = same.select(F.inline(counts)).where("n > 0")
    return rows.groupBy("status").agg(F.sum("n").cast("bigint").alias("n_files"), F.sum("bytes").cast("bigint").alias("n_bytes"))


def skipped_files(files: DataFrame) -> DataFrame:
    """Files a decode job leaves out, counted by cause (status, or misnamed, or superseded)."""
    probed = probe_files(files)
    losers = losing_paths(probed).select("path", F.lit(True).alias("_lost"))
    cause = (
        F.when(F.col("status") != png.OK, F.col("status"))
        .when(F.col("asset_id").isNull(), F.lit("misnamed"))
        .when(F.coalesce(F.col("_lost"), F.lit(False)), F.lit("superseded"))
    )
    return probed.join(losers, "path", "left").where(cause.isNotNull()).groupBy(cause.alias("cause")).agg(F.count(F.lit(1)).alias("n_files"))


def shape_audit(files: DataFrame) -> DataFrame:
    """Count of used images with mean/min/max of height, width and channels, and distinct shapes."""
    probed = probe_files(files)
    used = probed.where((F.col("status") == png.OK) & F.col("asset_id").isNotNull()).join(losing_paths(probed), "path", "left_anti")
    return used.agg(
        F.count(F.lit(1)).alias("n_images"),
        F.avg("height").alias("mean_height"), F.min("height").alias("min_height"), F.max("height").alias("max_height"),
        F.avg("width").alias("mean_width"), F.min("width").alias("min_width"), F.max("width").alias("max_width"),
        F.avg("n_channels").alias("mean_channels"), F.min("n_channels").alias("min_channels"), F.max("n_channels").alias("max_channels"),
        F.count_distinct("height", "width", "n_channels").alias("n_shapes"),
    )


def preview(files: DataFrame, offset: int = 0, n: int = 15) -> DataFrame:
    """Gallery positions offset+1..offset+n of well-named PNG-signature files in asset_id order."""
    cand = named(files).where(F.col("asset_id").isNotNull() & has_png_signature("content")).select("asset_id", "path", "length")
    top = cand.orderBy("asset_id", "path").limit(offset + n)
    # top holds at most offset + n rows.
    ranked = with_global_position(top, ["asset_id", "path"], "position", partitions=1)
    return ranked.where(F.col("position") > offset).select("position", "asset_id", "path", "length")


# --- decoding and pixel outputs -----------------------------------------------------------------

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("n_channels", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)


def _decode(row: dict) -> list[dict]:
    status, img = png.decode(row["content"])
    if status != png.OK:
        return []
    h, w, c = img.shape
    return [{"height": h, "width": w, "n_channels": c, "data": img.tobytes()}]


def decode_images(files: DataFrame) -> DataFrame:
    """One row per used image: asset_id, path, height, width, n_channels and RGB (or gray) bytes."""
    src = usable_files(files).select("asset_id", "path", "content")
    return map_files(src, _decode, DECODED_SCHEMA, ("asset_id", "path"))


def _image_of(row: dict):
    status, img = png.decode(row["content"])
    return img if status == png.OK else None


GRAY_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.LongType()),
        T.StructField("formula", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("gray", T.ArrayType(T.DoubleType())),
    ]
)


def grayscale(files: DataFrame, formulas=pixels.GRAY_FORMULAS) -> DataFrame:
    """Gray planes of every used image under each named formula, row-major doubles."""

    def fn(row):
        img = _image_of(row)
        if img is None:
            return []
        h, w, _ = img.shape
        return [{"formula": f, "height": h, "width": w, "gray": pixels.gray(img, f).ravel()} for f in formulas]

    src = usable_files(files).select("asset_id", "path", "content")
    return map_files(src, fn, GRAY_SCHEMA, ("asset_id",))


MASK_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.LongType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("kept_pixels", T.LongType()),
    ]
)


def _mask(row):
    img = _image_of(row)
    if img is None:
        return []
    y = pixels.luma(img)
    t = pixels.otsu_threshold(y)
    out, kept = pixels.masked(img, y, t)
    h, w, _ = img.shape
    return [{"height": h, "width": w, "data": out.tobytes(), "kept_pixels": kept}]


def mask_background(files: DataFrame) -> DataFrame:
    """Each used image with pixels at or below 0.99 of its Otsu threshold blacked out (RGB)."""
    src = usable_files(files).select("asset_id", "path", "content")
    return map_files(src, _mask, MASK_SCHEMA, ("asset_id",))


CROP_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.LongType()),
        T.StructField("has_object", T.BooleanType()),
        T.StructField("row_start", T.IntegerType()),
        T.StructField("row_end", T.IntegerType()),
        T.StructField("col_start", T.IntegerType()),
        T.StructField("col_end", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)


def _crop(row):
    img = _image_of(row)
    if img is None:
        return []
    seg = pixels.segment(img)
    r0, r1, c0, c1 = seg["window"]
    window = pixels.as_rgb(img).astype(np.uint8)[r0:r1, c0:c1, :]
    return [
        {"has_object": seg["largest"] is not None, "row_start": r0, "row_end": r1, "col_start": c0, "col_end": c1, "data": window.tobytes()}
    ]


def crop_to_object(files: DataFrame, with_path: bool = False) -> DataFrame:
    """Each used image cut to the 1.5x square window around its largest bright region (RGB)."""
    src = usable_files(files).select("asset_id", "path", "content")
    if with_path:
        return map_files(src, _crop, T.StructType([T.StructField("path", T.StringType()), *CROP_SCHEMA]), ("path", "asset_id"))
    return map_files(src, _crop, CROP_SCHEMA, ("asset_id",))


# --- per-image analysis (small results) -----------------------------------------------------------

REGION = T.StructType(
    [
        T.StructField("region_id", T.IntegerType()),
        T.StructField("area", T.LongType()),
        T.StructField("min_row", T.IntegerType()),
        T.StructField("min_col", T.IntegerType()),
        T.StructField("max_row", T.IntegerType()),
        T.StructField("max_col", T.IntegerType()),
    ]
)

ANALYSIS_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.LongType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("n_channels", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("n_above", T.LongType()),
        T.StructField("n_mask", T.LongType()),
        T.StructField("regions", T.ArrayType(REGION)),
        T.StructField("largest", REGION),
        T.StructField("row_start", T.IntegerType()),
        T.StructField("row_end", T.IntegerType()),
        T.StructField("col_start", T.IntegerType()),
        T.StructField("col_end", T.IntegerType()),
    ]
)


def _region_dict(reg):
    keys = ("region_id", "area", "min_row", "min_col", "max_row", "max_col")
    return dict(zip(keys, reg)) if reg is not None else None


def _analyse(row):
    img = _image_of(row)
    if img is None:
        return []
    seg = pixels.segment(img)
    h, w, c = img.shape
    r0, r1, c0, c1 = seg["window"]
    return [
        {
            "height": h, "width": w, "n_channels": c,
            "threshold": seg["threshold"], "n_above": seg["n_above"], "n_mask": seg["n_mask"],
            "regions": [_region_dict(r) for r in seg["regions"]], "largest": _region_dict(seg["largest"]),
            "row_start": r0, "row_end": r1, "col_start": c0, "col_end": c1,
        }
    ]


def analyse(files: DataFrame) -> DataFrame:
    """Per used image: shape, Otsu threshold, pixel counts, all regions, largest region, crop window."""
    src = usable_files(files).select("asset_id", "path", "content")
    return map_files(src, _analyse, ANALYSIS_SCHEMA, ("asset_id",))


def otsu(analysis: DataFrame) -> DataFrame:
    return analysis.select("asset_id", "threshold", "n_above", F.col("n_mask"))


def regions(analysis: DataFrame) -> DataFrame:
    return analysis.select("asset_id", F.inline("regions"))


def largest_region(analysis: DataFrame) -> DataFrame:
    return analysis.where(F.col("largest").isNotNull()).select(
        "asset_id", "largest.*", F.size("regions").cast("bigint").alias("n_regions")
    )


def object_summary(analysis: DataFrame) -> DataFrame:
    """One quality row per image: threshold, kept and foreground pixels, regions, crop size."""
    big = F.col("largest")
    touches = (
        (big.getField("min_row") == 0) | (big.getField("min_col") == 0)
        | (big.getField("max_row") == F.col("height")) | (big.getField("max_col") == F.col("width"))
    )
    return analysis.select(
        "asset_id", "height", "width", "threshold",
        F.col("n_mask").alias("kept_pixels"),
        F.col("n_above").alias("foreground"),
        F.size("regions").cast("bigint").alias("n_regions"),
        big.getField("area").alias("largest_area"),
        big.isNotNull().alias("has_object"),
        (F.col("row_end") - F.col("row_start")).alias("crop_height"),
        (F.col("col_end") - F.col("col_start")).alias("crop_width"),
        F.coalesce(touches, F.lit(False)).alias("touches_border"),
    )


# --- intensity statistics ---------------------------------------------------------------------------

HIST_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.LongType()),
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
        T.StructField("counts", T.ArrayType(T.LongType())),
    ]
)


def intensity_histogram(files: DataFrame, bins: int = 256) -> DataFrame:
    """Per image, ``bins`` equal-width bins of channel-mean intensity over its own range."""

    def fn(row):
        img = _image_of(row)
        if img is None:
            return []
        lo, hi, counts = pixels.range_histogram(pixels.gray(img, "mean"), bins)
        return [{"lo": lo, "hi": hi, "counts": counts.tolist()}]

    src = usable_files(files).select("asset_id", "path", "content")
    h = map_files(src, fn, HIST_SCHEMA, ("asset_id",))
    width = F.col("hi") - F.col("lo")
    return h.select("asset_id", "lo", "hi", F.posexplode("counts").alias("_k", "n")).select(
        "asset_id",
        (F.col("_k") + 1).cast("int").alias("bin"),
        (F.col("lo") + F.col("_k") * width / bins).alias("lower"),
        (F.col("lo") + (F.col("_k") + 1) * width / bins).alias("upper"),
        F.col("n").cast("bigint"),
    )


MOMENT_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.LongType()),
        T.StructField("n_pixels", T.LongType()),
        T.StructField("sum", T.LongType()),
        T.StructField("sum_sq", T.LongType()),
    ]
)


def intensity_moments(files: DataFrame, formula: str = "swapped") -> DataFrame:
    """Per used image: pixel count and the exact integer sum and sum of squares of its gray plane."""
    return intensity_moments_of(usable_files(files).select("asset_id", "path", "content"), formula)


def intensity_moments_of(src: DataFrame, formula: str = "swapped", more: tuple[str, ...] = ()) -> DataFrame:
    """Integer gray moments of (asset_id, content, more...) rows that decode; others give no row."""

    def fn(row):
        img = _image_of(row)
        if img is None:
            return []
        y = pixels.int_gray(img, formula)
        return [{"n_pixels": int(y.size), "sum": int(y.sum()), "sum_sq": int((y * y).sum())}]

    schema = T.StructType([*[src.schema[c] for c in more], *MOMENT_SCHEMA.fields])
    return map_files(src.select("asset_id", "content", *more), fn, schema, ("asset_id", *more))


def pooled_moments(moments: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Pixel-weighted mean and population std from per-image integer moments.

    Sums are exact integers; the variance (n * sum_sq - sum^2) / n^2 is formed in 38-digit
    decimals so no cancellation or overflow occurs before the final division.
    """
    keys = keys or []
    dec = T.DecimalType(38, 0)
    agg = moments.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_images"),
        F.sum(F.col("n_pixels").cast(dec)).alias("_n"),
        F.sum(F.col("sum").cast(dec)).alias("_s"),
        F.sum(F.col("sum_sq").cast(dec)).alias("_ss"),
        F.avg(F.col("sum") / F.col("n_pixels")).alias("mean_image_mean"),
    )
    var_num = F.col("_n") * F.col("_ss") - F.col("_s") * F.col("_s")
    return agg.select(
        *keys,
        F.col("n_images").cast("bigint"),
        F.col("_n").cast("bigint").alias("n_pixels"),
        (F.col("_s").cast("double") / F.col("_n").cast("double")).alias("mean"),
        F.sqrt(var_num.cast("double") / (F.col("_n").cast("double") * F.col("_n").cast("double"))).alias("std"),
        "mean_image_mean",
    )


def global_intensity(files: DataFrame, formula: str = "swapped") -> DataFrame:
    stats = pooled_moments(intensity_moments(files, formula))
    return stats.select(F.lit(formula).alias("formula"), "n_images", "n_pixels", "mean", "std")
