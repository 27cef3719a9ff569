"""Reference SQL (DuckDB dialect) stating what several catalogue and label jobs return.

Tests run each statement over the same Parquet tables, registered as views under their table
names, and compare it with the Spark job. Statements are independent of the Spark code: they
spell out the semantics (NaN as null, exact class text, linear quantiles, closed last bin).
"""

from __future__ import annotations

CATALOG_COLUMNS = [
    "obj_ID", "alpha", "delta", "u", "g", "r", "i", "z", "run_ID", "rerun_ID", "cam_col", "field_ID",
    "spec_obj_ID", "class", "redshift", "plate", "MJD", "fiber_ID", "loaded_at",
]
FLOATS = ["alpha", "delta", "u", "g", "r", "i", "z", "redshift"]
NUMERIC = [c for c in CATALOG_COLUMNS if c not in ("class", "loaded_at")]
MAGS = ["u", "g", "r", "i", "z"]

# The catalogue with NaN read as null.
_CAT = "cat AS (SELECT " + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in FLOATS else f'"{c}"' for c in CATALOG_COLUMNS
) + " FROM photo_catalog)"
# The numeric columns as double, long form, -0.0 as 0.0, missing values dropped.
_LONG = "lng AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(\"{c}\" AS DOUBLE) + 0.0 AS value FROM cat WHERE \"{c}\" IS NOT NULL" for c in NUMERIC
) + ")"
_SENTINEL_ROW = "(coalesce(u = -9999, false) OR coalesce(g = -9999, false) OR coalesce(z = -9999, false))"
_CODE = "CASE class WHEN 'GALAXY' THEN 0 WHEN 'STAR' THEN 1 WHEN 'QSO' THEN 2 END"
_CURRENT = "cur AS (SELECT * FROM cat QUALIFY row_number() OVER (PARTITION BY obj_ID ORDER BY loaded_at DESC) = 1)"
_TECH = ["obj_ID", "spec_obj_ID", "run_ID", "rerun_ID", "cam_col", "field_ID", "plate", "MJD", "fiber_ID"]


def _missing(c: str) -> str:
    return f"(\"{c}\" IS NULL OR isnan(\"{c}\"))" if c in FLOATS else f"(\"{c}\" IS NULL)"


MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS n_missing FROM photo_catalog" for c in CATALOG_COLUMNS
)

_TYPES = {
    "obj_ID": "bigint", "spec_obj_ID": "decimal(20,0)", "class": "string", "loaded_at": "timestamp",
    **{c: "double" for c in FLOATS}, **{c: "int" for c in ["run_ID", "rerun_ID", "cam_col", "field_ID", "plate", "MJD", "fiber_ID"]},
}
TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT {k + 1} AS position, '{c}' AS column_name, '{_TYPES[c]}' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, 19 AS n_columns, "
    f"CAST(count(*) FILTER (WHERE NOT {_missing(c)}) AS BIGINT) AS non_null FROM photo_catalog"
    for k, c in enumerate(CATALOG_COLUMNS)
)

OVERVIEW_BEFORE_AFTER_SQL = (
    " UNION ALL ".join(
        f"SELECT 'raw' AS stage, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, 19 AS n_columns, "
        f"CAST(count(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS n_missing FROM photo_catalog"
        for c in CATALOG_COLUMNS
    )
    + " UNION ALL "
    + " UNION ALL ".join(
        f"SELECT 'clean' AS stage, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, 10 AS n_columns, "
        f"CAST(count(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS n_missing FROM photo_catalog WHERE NOT {_SENTINEL_ROW}"
        for c in CATALOG_COLUMNS if c not in _TECH
    )
)

SENTINEL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} = -9999) AS BIGINT) AS n_sentinel FROM photo_catalog" for c in ["u", "g", "z"]
)

NUMERIC_SUMMARY_SQL = f"""
WITH {_CAT}, {_LONG}
SELECT column_name, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM lng GROUP BY column_name
"""

SKEWNESS_SQL = f"""
WITH {_CAT}, {_LONG},
s AS (SELECT column_name, count(*) AS n, min(value) AS lo, max(value) AS hi, skewness(value) AS sk FROM lng GROUP BY column_name),
r AS (SELECT column_name, round(CASE WHEN n < 3 THEN NULL WHEN lo = hi THEN 0.0 ELSE sk END, 3) AS skewness FROM s)
SELECT column_name, skewness,
       CASE WHEN abs(skewness) < 0.5 THEN 'symmetric' WHEN abs(skewness) <= 1 THEN 'moderate' WHEN abs(skewness) > 1 THEN 'high' END AS band,
       CAST(row_number() OVER (ORDER BY skewness DESC NULLS LAST, column_name) AS INTEGER) AS rank
FROM r
"""

RANGES_AND_MODES_SQL = f"""
WITH {_CAT}, {_LONG},
f AS (SELECT column_name, value, count(*) AS n FROM lng GROUP BY column_name, value),
m AS (SELECT column_name, value AS mode, n AS mode_count FROM f QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) = 1)
SELECT r.column_name, r.min, r.max, m.mode, CAST(m.mode_count AS BIGINT) AS mode_count
FROM (SELECT column_name, min(value) AS min, max(value) AS max FROM lng GROUP BY column_name) r JOIN m USING (column_name)
"""

REDSHIFT_PROFILE_SQL = f"""
WITH {_CAT}, x AS (SELECT redshift + 0.0 AS x FROM cat),
m AS (SELECT x AS mode FROM x WHERE x IS NOT NULL GROUP BY x ORDER BY count(*) DESC, x LIMIT 1)
SELECT CAST(count(*) AS BIGINT) AS n_rows, min(x) AS min, max(x) AS max, avg(x) AS mean, quantile_cont(x, 0.5) AS median,
       stddev_samp(x) AS std, (SELECT mode FROM m) AS mode, CAST(count(DISTINCT x) AS BIGINT) AS n_distinct,
       CAST(count(*) FILTER (WHERE x = 0) AS BIGINT) AS n_zero, CAST(count(*) FILTER (WHERE x < 0) AS BIGINT) AS n_negative,
       CAST(count(*) FILTER (WHERE x > 0) AS BIGINT) AS n_positive,
       100.0 * count(*) FILTER (WHERE x = 0) / count(*) AS pct_zero, 100.0 * count(*) FILTER (WHERE x < 0) / count(*) AS pct_negative,
       100.0 * count(*) FILTER (WHERE x > 0) / count(*) AS pct_positive
FROM x
"""

_SIGN_COLUMNS = """CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE redshift > 0) AS BIGINT) AS above_zero, CAST(count(*) FILTER (WHERE redshift = 0) AS BIGINT) AS at_zero,
       CAST(count(*) FILTER (WHERE redshift < 0) AS BIGINT) AS below_zero,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE redshift > 0) / count(*) END AS pct_above,
       min(redshift) FILTER (WHERE redshift > 0) AS min_above, max(redshift) FILTER (WHERE redshift > 0) AS max_above,
       avg(redshift) FILTER (WHERE redshift > 0) AS mean_above, quantile_cont(redshift, 0.5) FILTER (WHERE redshift > 0) AS median_above"""

STAR_SIGN_PROFILE_SQL = f"WITH {_CAT} SELECT 'STAR' AS class_value, {_SIGN_COLUMNS} FROM cat WHERE class = 'STAR'"
CLASS_SIGN_PROFILE_SQL = f"WITH {_CAT} SELECT class AS class_value, {_SIGN_COLUMNS} FROM cat GROUP BY class"

CLASS_FREQUENCIES_SQL = """
WITH c AS (SELECT class AS value, count(*) AS n FROM photo_catalog WHERE class IS NOT NULL GROUP BY class)
SELECT value, CAST(n AS BIGINT) AS n, CAST(row_number() OVER (ORDER BY n DESC, encode(value)) AS INTEGER) AS rank_by_count,
       CAST(row_number() OVER (ORDER BY encode(value)) AS INTEGER) AS rank_by_value
FROM c
"""

NUMERIC_FREQUENCIES_SQL = f"""
WITH {_CAT}, {_LONG}
SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM lng WHERE value <> -9999 GROUP BY column_name, value
"""

ZERO_REDSHIFT_CLASS_MIX_SQL = f"""
WITH {_CAT}, z AS (SELECT class FROM cat WHERE redshift = 0)
SELECT class AS class_value, CAST(count(*) AS BIGINT) AS n, count(*) / (SELECT count(*) FROM z) AS share FROM z GROUP BY class
"""


def _histogram_sql(long_cte: str, bins: int = 50) -> str:
    return f"""
WITH {long_cte},
rg AS (SELECT column_name, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
              CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi FROM lng GROUP BY column_name),
b AS (SELECT l.column_name, least({bins}, CAST(floor({bins}.0 * (l.value - rg.lo) / (rg.hi - rg.lo)) AS BIGINT) + 1) AS bin
      FROM lng l JOIN rg USING (column_name)),
c AS (SELECT column_name, bin, count(*) AS n FROM b GROUP BY column_name, bin),
g AS (SELECT column_name, lo, hi, CAST(unnest(range(1, {bins + 1})) AS INTEGER) AS bin FROM rg)
SELECT g.column_name, g.bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / {bins} AS lower, g.lo + g.bin * (g.hi - g.lo) / {bins} AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c ON g.column_name = c.column_name AND g.bin = c.bin
"""


HISTOGRAMS_SQL = "WITH " + _CAT + ", " + _histogram_sql(_LONG)[len("\nWITH "):]
_MAG_LONG = "lng AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} + 0.0 AS value FROM cat WHERE {c} > -100" for c in MAGS
) + ")"
MAGNITUDE_HISTOGRAMS_SQL = "WITH " + _CAT + ", " + _histogram_sql(_MAG_LONG)[len("\nWITH "):]


def _box_sql(long_cte: str, key: str) -> str:
    return f"""
WITH {long_cte},
q AS (SELECT {key}, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM lng GROUP BY {key}),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.{key}, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3, f.iqr, f.lower_fence, f.upper_fence,
       min(l.value) FILTER (WHERE l.value >= f.lower_fence) AS lower_whisker, max(l.value) FILTER (WHERE l.value <= f.upper_fence) AS upper_whisker,
       CAST(count(*) FILTER (WHERE l.value < f.lower_fence OR l.value > f.upper_fence) AS BIGINT) AS n_outliers
FROM f JOIN lng l USING ({key})
GROUP BY f.{key}, f.n, f.q1, f.median, f.q3, f.iqr, f.lower_fence, f.upper_fence
"""


BOX_SUMMARY_SQL = "WITH " + _CAT + ", " + _box_sql(
    "lng AS (" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM cat WHERE {c} IS NOT NULL" for c in MAGS + ["redshift"]) + ")",
    "column_name",
)[len("\nWITH "):]
BOX_SUMMARY_BY_CLASS_SQL = "WITH " + _CAT + ", " + _box_sql(
    f"lng AS (SELECT class AS class_name, redshift AS value FROM cat WHERE NOT {_SENTINEL_ROW} AND class IN ('GALAXY', 'STAR', 'QSO') AND redshift IS NOT NULL)",
    "class_name",
)[len("\nWITH "):]

_CLEAN_COLS = ["alpha", "delta", "u", "g", "r", "i", "z", "class_code", "redshift"]
_CLEAN = f"cl AS (SELECT alpha, delta, u, g, r, i, z, CAST({_CODE} AS DOUBLE) AS class_code, redshift FROM cat WHERE NOT {_SENTINEL_ROW})"


def _corr(a: str, b: str) -> str:
    return (
        f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
        f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END"
    )


CORRELATIONS_SQL = f"WITH {_CAT}, {_CLEAN} " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr(a, b)} AS corr, CAST(regr_count({b}, {a}) AS BIGINT) AS n_pairs FROM cl"
    for a in _CLEAN_COLS for b in _CLEAN_COLS
)

REDSHIFT_CORRELATIONS_SQL = (
    f"WITH {_CAT}, {_CLEAN}, c AS ("
    + " UNION ALL ".join(f"SELECT '{a}' AS column_name, {_corr(a, 'redshift')} AS corr FROM cl" for a in _CLEAN_COLS)
    + ") SELECT column_name, corr, CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, column_name) AS INTEGER) AS rank FROM c"
)

MAGNITUDE_REDSHIFT_DENSITY_SQL = (
    f"WITH {_CAT}, p AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {c} AS x, redshift AS y FROM cat WHERE NOT {_SENTINEL_ROW} AND {c} IS NOT NULL AND redshift IS NOT NULL" for c in MAGS
    )
    + """),
rg AS (SELECT feature,
  CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xl, CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xh,
  CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS yl, CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yh
  FROM p GROUP BY feature)
SELECT feature, CAST(least(50, floor(50.0 * (x - xl) / (xh - xl)) + 1) AS INTEGER) AS x_bin,
       CAST(least(50, floor(50.0 * (y - yl) / (yh - yl)) + 1) AS INTEGER) AS y_bin, CAST(count(*) AS BIGINT) AS n
FROM p JOIN rg USING (feature) GROUP BY ALL
"""
)

EXACT_DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {('CASE WHEN isnan(' + c + ') THEN NULL ELSE ' + c + ' + 0.0 END') if c in FLOATS else chr(34) + c + chr(34)}) AS BIGINT) AS n_distinct, "
    f"count(DISTINCT {('CASE WHEN isnan(' + c + ') THEN NULL ELSE ' + c + ' + 0.0 END') if c in FLOATS else chr(34) + c + chr(34)}) = 1 AS is_constant FROM photo_catalog"
    for c in CATALOG_COLUMNS
)

SENTINEL_FREE_ROWS_SQL = f"SELECT * FROM photo_catalog WHERE NOT {_SENTINEL_ROW}"
WITHOUT_TECHNICAL_COLUMNS_SQL = "SELECT alpha, delta, u, g, r, i, z, class, redshift, loaded_at FROM photo_catalog"
ENCODED_CLASSES_SQL = f"SELECT obj_ID, loaded_at, class AS class_text, CAST({_CODE} AS INTEGER) AS class_code FROM photo_catalog"
DECODED_CLASSES_SQL = f"""
SELECT obj_ID, loaded_at, CAST({_CODE} AS INTEGER) AS class_code,
       CASE {_CODE} WHEN 0 THEN 'GALAXY' WHEN 1 THEN 'STAR' WHEN 2 THEN 'QSO' END AS class_name FROM photo_catalog
"""
FILTERED_ROWS_SQL = f"WITH {_CAT} SELECT * FROM cat WHERE u > -100 AND g > -100 AND z > -100"
NUMERIC_PROJECTION_SQL = f"WITH {_CAT} SELECT " + ", ".join(f'"{c}"' for c in NUMERIC) + " FROM cat"
TYPED_READ_SQL = f"WITH {_CAT} SELECT * FROM cat"
PREVIEW_SQL = "SELECT CAST(row_number() OVER (ORDER BY loaded_at, obj_ID) AS BIGINT) AS position, * FROM photo_catalog ORDER BY loaded_at, obj_ID LIMIT 5"

REDSHIFT_REVISIONS_SQL = f"""
WITH {_CAT},
v AS (SELECT obj_ID, count(DISTINCT loaded_at) AS n_versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS latest_loaded_at,
             arg_min(redshift, loaded_at) AS r0, arg_max(redshift, loaded_at) AS r1, arg_min(class, loaded_at) AS c0, arg_max(class, loaded_at) AS c1
      FROM cat GROUP BY obj_ID)
SELECT obj_ID, CAST(n_versions AS BIGINT) AS n_versions, first_loaded_at, latest_loaded_at, r0 AS first_redshift, r1 AS latest_redshift,
       c0 AS first_class, c1 AS latest_class
FROM v WHERE n_versions >= 2 AND (r0 IS DISTINCT FROM r1 OR c0 IS DISTINCT FROM c1)
"""

REDSHIFT_BY_CLASS_SQL = f"""
WITH {_CAT}, {_CURRENT},
k AS (SELECT class AS class_name, redshift + 0.0 AS x FROM cur WHERE class IN ('GALAXY', 'STAR', 'QSO') AND redshift IS NOT NULL),
m AS (SELECT class_name, x AS mode FROM (SELECT class_name, x, count(*) AS n FROM k GROUP BY ALL)
      QUALIFY row_number() OVER (PARTITION BY class_name ORDER BY n DESC, x) = 1)
SELECT class_name, CAST(count(*) AS BIGINT) AS n, min(x) AS min, max(x) AS max, avg(x) AS mean, quantile_cont(x, 0.5) AS median,
       stddev_samp(x) AS std, any_value(m.mode) AS mode, CAST(count(*) FILTER (WHERE x = 0) AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE x < 0) AS BIGINT) AS n_negative, CAST(count(*) FILTER (WHERE x > 0) AS BIGINT) AS n_positive
FROM k JOIN m USING (class_name) GROUP BY class_name
"""

MAGNITUDES_BY_CLASS_SQL = (
    f"WITH {_CAT}, {_CURRENT}, k AS (SELECT * FROM cur WHERE NOT {_SENTINEL_ROW} AND class IN ('GALAXY', 'STAR', 'QSO')), lng AS ("
    + " UNION ALL ".join(f"SELECT class AS class_name, '{c}' AS column_name, {c} AS value FROM k WHERE {c} IS NOT NULL" for c in MAGS)
    + """)
SELECT class_name, column_name, CAST(count(*) AS BIGINT) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM lng GROUP BY class_name, column_name
"""
)

RUN_QUALITY_SQL = f"""
WITH {_CAT}
SELECT run_ID, CAST(count(*) AS BIGINT) AS n_rows, count(*) / (SELECT count(*) FROM cat) AS row_share,
       CAST(count(DISTINCT obj_ID) AS BIGINT) AS n_objects, CAST(count(*) FILTER (WHERE {_SENTINEL_ROW}) AS BIGINT) AS n_sentinel,
       CAST(count(*) FILTER (WHERE u IS NULL OR g IS NULL OR r IS NULL OR i IS NULL OR z IS NULL) AS BIGINT) AS n_missing_magnitude,
       avg(r) FILTER (WHERE r IS NOT NULL AND r <> -9999) AS mean_r
FROM cat GROUP BY run_ID
"""

_REASONS = f"""list_filter([
    CASE WHEN class IS NULL OR class NOT IN ('GALAXY', 'STAR', 'QSO') THEN 'bad_class' END,
    CASE WHEN u IS NULL OR g IS NULL OR r IS NULL OR i IS NULL OR z IS NULL THEN 'missing_magnitude' END,
    CASE WHEN alpha IS NULL OR delta IS NULL THEN 'missing_position' END,
    CASE WHEN redshift IS NULL THEN 'missing_redshift' END,
    CASE WHEN {_SENTINEL_ROW} THEN 'sentinel' END], lambda x: x IS NOT NULL)"""

QUARANTINE_SQL = f"""
WITH {_CAT}, t AS (SELECT DISTINCT obj_ID, loaded_at, {_REASONS} AS reasons, class AS class_text FROM cat)
SELECT obj_ID, loaded_at, reasons, class_text FROM t WHERE len(reasons) > 0
"""

BATCH_QUALITY_SQL = f"""
WITH {_CAT}, first AS (SELECT obj_ID, min(loaded_at) AS f FROM cat GROUP BY obj_ID),
red AS (SELECT loaded_at, count(DISTINCT obj_ID) AS n FROM cat JOIN first USING (obj_ID) WHERE loaded_at > f GROUP BY loaded_at)
SELECT loaded_at, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT obj_ID) AS BIGINT) AS n_objects,
       CAST(count(*) - count(DISTINCT obj_ID) AS BIGINT) AS n_repeats, CAST(coalesce(any_value(red.n), 0) AS BIGINT) AS n_redelivered,
       CAST(count(*) FILTER (WHERE {_SENTINEL_ROW}) AS BIGINT) AS n_sentinel,
       CAST(count(*) FILTER (WHERE u IS NULL OR g IS NULL OR r IS NULL OR i IS NULL OR z IS NULL) AS BIGINT) AS n_missing_magnitude,
       CAST(count(*) FILTER (WHERE class IS NULL OR class NOT IN ('GALAXY', 'STAR', 'QSO')) AS BIGINT) AS n_bad_class
FROM cat LEFT JOIN red USING (loaded_at) GROUP BY loaded_at
"""

CURRENT_CATALOG_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY obj_ID ORDER BY loaded_at DESC) AS rn,
         CAST(count(*) OVER (PARTITION BY obj_ID) AS BIGINT) AS n_deliveries, min(loaded_at) OVER (PARTITION BY obj_ID) AS first_loaded_at
  FROM photo_catalog) WHERE rn = 1
"""

CATALOG_INGEST_SQL = f"""
WITH {_CAT}
SELECT * FROM cat WHERE len({_REASONS}) = 0
QUALIFY row_number() OVER (PARTITION BY obj_ID ORDER BY loaded_at DESC) = 1
"""

HOURLY_LOAD_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, loaded_at) AS window_start,
       CASE WHEN class IN ('GALAXY', 'STAR', 'QSO') THEN class ELSE 'OTHER' END AS class_name,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE {_SENTINEL_ROW}) AS BIGINT) AS n_sentinel
FROM photo_catalog GROUP BY ALL
"""

# --- labels and mapping -------------------------------------------------------------------------

_FILES = "f AS (SELECT path, CAST(regexp_extract(path, '(^|/)([0-9]+)\\.png$', 2) AS BIGINT) AS asset_id FROM image_files WHERE regexp_matches(path, '(^|/)[0-9]+\\.png$'))"
_MAP = "m AS (SELECT DISTINCT asset_id, objid, sample FROM asset_map)"
_LAB = "l AS (SELECT DISTINCT dr7objid, gz2_class FROM morphology_labels)"

TAGS_SQL = """
WITH t AS (SELECT gz2_class AS label, min(dr7objid) AS first_objid, count(*) AS n_rows FROM morphology_labels WHERE gz2_class IS NOT NULL GROUP BY gz2_class)
SELECT label, first_objid, CAST(row_number() OVER (ORDER BY first_objid, encode(label)) AS INTEGER) AS order_pos, CAST(n_rows AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM t) AS BIGINT) AS n_labels FROM t
"""

TAG_FAMILIES_SQL = """
WITH t AS (SELECT gz2_class AS tag, count(*) AS n FROM morphology_labels WHERE length(gz2_class) > 0 GROUP BY gz2_class)
SELECT substring(tag, 1, 1) AS family, CAST(count(*) AS BIGINT) AS n_labels, list_sort(list(tag)) AS labels, CAST(sum(n) AS BIGINT) AS n_rows
FROM t GROUP BY 1
"""

MAPPING_AUDIT_SQL = """
WITH multi AS (SELECT objid FROM (SELECT DISTINCT objid, asset_id FROM asset_map) GROUP BY objid HAVING count(*) > 1),
d AS (SELECT sample, count(*) AS n FROM (SELECT DISTINCT * FROM asset_map) GROUP BY sample),
mu AS (SELECT sample, count(*) AS n FROM (SELECT DISTINCT sample, objid FROM asset_map) JOIN multi USING (objid) GROUP BY sample)
SELECT a.sample, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - any_value(d.n) AS BIGINT) AS n_repeats,
       CAST(count(DISTINCT asset_id) AS BIGINT) AS n_assets, CAST(count(DISTINCT objid) AS BIGINT) AS n_objects,
       CAST(coalesce(any_value(mu.n), 0) AS BIGINT) AS n_multi_asset_objects
FROM asset_map a JOIN d USING (sample) LEFT JOIN mu USING (sample) GROUP BY a.sample
"""

VOTE_PROFILE_SQL = """
WITH l AS (SELECT DISTINCT * FROM morphology_labels WHERE length(gz2_class) > 0)
SELECT substring(gz2_class, 1, 1) AS family, CAST(count(*) AS BIGINT) AS n_objects, avg(smooth_frac) AS mean_smooth,
       avg(features_frac) AS mean_features, avg(artifact_frac) AS mean_artifact, avg(total_classifications) AS mean_classifications,
       sum(total_votes) / sum(total_classifications) AS votes_per_classification
FROM l GROUP BY 1
"""

LABELLED_INDEX_SQL = f"""
WITH {_FILES}, {_MAP}, {_LAB}
SELECT f.asset_id, f.path, m.objid, m.sample, l.gz2_class,
       CASE WHEN length(l.gz2_class) > 0 THEN substring(l.gz2_class, 1, 1) END AS family
FROM f JOIN m USING (asset_id) JOIN l ON l.dr7objid = m.objid
"""

JOIN_AUDIT_SQL = f"""
WITH {_FILES}, {_MAP}, {_LAB},
fm AS (SELECT f.asset_id, m.objid, l.dr7objid FROM f LEFT JOIN m USING (asset_id) LEFT JOIN l ON l.dr7objid = m.objid)
SELECT CAST(count(*) AS BIGINT) AS n_image_files, CAST(count(dr7objid) AS BIGINT) AS n_matched,
       CAST(count(*) FILTER (WHERE objid IS NULL) AS BIGINT) AS n_images_unmapped,
       CAST(count(*) FILTER (WHERE objid IS NOT NULL AND dr7objid IS NULL) AS BIGINT) AS n_mapped_unlabelled,
       CAST((SELECT count(*) FROM m WHERE asset_id NOT IN (SELECT asset_id FROM f)) AS BIGINT) AS n_map_rows_without_image,
       CAST((SELECT count(*) FROM l WHERE dr7objid NOT IN (SELECT dr7objid FROM fm WHERE dr7objid IS NOT NULL)) AS BIGINT) AS n_labels_without_image
FROM fm
"""

FAMILY_BALANCE_SQL = f"""
WITH {_FILES}, {_MAP}, l AS (SELECT DISTINCT dr7objid, gz2_class, substring(gz2_class, 1, 1) AS family FROM morphology_labels WHERE length(gz2_class) > 0),
im AS (SELECT family, count(*) AS n FROM f JOIN m USING (asset_id) JOIN l ON l.dr7objid = m.objid GROUP BY family)
SELECT l.family, CAST(count(DISTINCT gz2_class) AS BIGINT) AS n_labels, CAST(count(*) AS BIGINT) AS n_objects,
       count(*) / (SELECT count(*) FROM l) AS object_share, CAST(coalesce(any_value(im.n), 0) AS BIGINT) AS n_images
FROM l LEFT JOIN im USING (family) GROUP BY l.family
"""


def reference_sql() -> dict[str, str]:
    """Query name -> reference statement."""
    return {
        "null_counts": MISSING_COUNTS_SQL,
        "table_overview": TABLE_OVERVIEW_SQL,
        "table_overview_before_after": OVERVIEW_BEFORE_AFTER_SQL,
        "sentinel_counts": SENTINEL_COUNTS_SQL,
        "describe_numeric": NUMERIC_SUMMARY_SQL,
        "column_skewness": SKEWNESS_SQL,
        "range_and_mode": RANGES_AND_MODES_SQL,
        "target_profile": REDSHIFT_PROFILE_SQL,
        "subgroup_sign_profile": STAR_SIGN_PROFILE_SQL,
        "class_sign_profile": CLASS_SIGN_PROFILE_SQL,
        "value_counts": CLASS_FREQUENCIES_SQL,
        "value_counts_all_columns": NUMERIC_FREQUENCIES_SQL,
        "conditional_value_counts": ZERO_REDSHIFT_CLASS_MIX_SQL,
        "histogram": HISTOGRAMS_SQL,
        "histogram_filtered": MAGNITUDE_HISTOGRAMS_SQL,
        "box_stats": BOX_SUMMARY_SQL,
        "grouped_box_stats": BOX_SUMMARY_BY_CLASS_SQL,
        "correlation_matrix": CORRELATIONS_SQL,
        "target_correlations": REDSHIFT_CORRELATIONS_SQL,
        "feature_target_density": MAGNITUDE_REDSHIFT_DENSITY_SQL,
        "distinct_counts": EXACT_DISTINCT_COUNTS_SQL,
        "catalog_drop_sentinels": SENTINEL_FREE_ROWS_SQL,
        "catalog_drop_columns": WITHOUT_TECHNICAL_COLUMNS_SQL,
        "encode_class": ENCODED_CLASSES_SQL,
        "decode_class": DECODED_CLASSES_SQL,
        "catalog_filter_rows": FILTERED_ROWS_SQL,
        "catalog_numeric_columns": NUMERIC_PROJECTION_SQL,
        "catalog_typed_read": TYPED_READ_SQL,
        "catalog_preview": PREVIEW_SQL,
        "redshift_revisions": REDSHIFT_REVISIONS_SQL,
        "redshift_by_class": REDSHIFT_BY_CLASS_SQL,
        "describe_by_class": MAGNITUDES_BY_CLASS_SQL,
        "run_quality_profile": RUN_QUALITY_SQL,
        "catalog_quarantine": QUARANTINE_SQL,
        "catalog_batch_quality": BATCH_QUALITY_SQL,
        "catalog_current_upsert": CURRENT_CATALOG_SQL,
        "catalog_stream_ingest": CATALOG_INGEST_SQL,
        "hourly_load_counts": HOURLY_LOAD_COUNTS_SQL,
        "distinct_labels": TAGS_SQL,
        "label_families": TAG_FAMILIES_SQL,
        "asset_map_audit": MAPPING_AUDIT_SQL,
        "vote_profile_by_family": VOTE_PROFILE_SQL,
        "labeled_images_job": LABELLED_INDEX_SQL,
        "label_join_audit": JOIN_AUDIT_SQL,
        "label_family_balance": FAMILY_BALANCE_SQL,
    }
