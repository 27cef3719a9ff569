"""Each SQL-stated job matches its DuckDB reference statement on the sf0.01 tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from starsieve.plans import catalog, images, jobs, streams
from starsieve.plans.sql import reference_sql
from tests.compare import assert_same_rows

JOBS = {
    "null_counts": (catalog.missing_counts, ["column_name"]),
    "table_overview": (catalog.overview, ["column_name"]),
    "table_overview_before_after": (catalog.overview_before_after, ["stage", "column_name"]),
    "sentinel_counts": (catalog.sentinels, ["column_name"]),
    "describe_numeric": (catalog.numeric_summary, ["column_name"]),
    "column_skewness": (catalog.skewness, ["column_name"]),
    "range_and_mode": (catalog.ranges_and_modes, ["column_name"]),
    "target_profile": (catalog.redshift_profile, None),
    "subgroup_sign_profile": (catalog.star_sign_profile, None),
    "class_sign_profile": (catalog.sign_profile_by_class, ["class_value"]),
    "value_counts": (catalog.class_frequencies, ["value"]),
    "value_counts_all_columns": (catalog.numeric_frequencies, ["column_name", "value"]),
    "conditional_value_counts": (catalog.zero_redshift_class_mix, ["class_value"]),
    "histogram": (catalog.histograms, ["column_name", "bin"]),
    "histogram_filtered": (catalog.magnitude_histograms, ["column_name", "bin"]),
    "box_stats": (catalog.box_summary, ["column_name"]),
    "grouped_box_stats": (catalog.box_summary_by_class, ["class_name"]),
    "correlation_matrix": (catalog.correlations, ["col_a", "col_b"]),
    "target_correlations": (catalog.redshift_correlations, ["column_name"]),
    "feature_target_density": (catalog.magnitude_redshift_density, ["feature", "x_bin", "y_bin"]),
    "distinct_counts": (catalog.exact_distinct_counts, ["column_name"]),
    "catalog_drop_sentinels": (catalog.sentinel_free_rows, None),
    "catalog_drop_columns": (catalog.without_technical_columns, None),
    "encode_class": (catalog.encoded_classes, None),
    "decode_class": (catalog.decoded_classes, None),
    "catalog_filter_rows": (catalog.filtered_rows, None),
    "catalog_numeric_columns": (catalog.numeric_projection, None),
    "catalog_typed_read": (catalog.typed_read, None),
    "catalog_preview": (catalog.preview, ["position"]),
    "redshift_revisions": (catalog.redshift_revisions, ["obj_ID"]),
    "redshift_by_class": (catalog.redshift_by_class, ["class_name"]),
    "describe_by_class": (catalog.magnitudes_by_class, ["class_name", "column_name"]),
    "run_quality_profile": (catalog.run_quality, ["run_ID"]),
    "catalog_quarantine": (catalog.quarantined_rows, ["obj_ID", "loaded_at"]),
    "catalog_batch_quality": (catalog.batch_quality, ["loaded_at"]),
    "catalog_current_upsert": (jobs.current_catalog, ["obj_ID"]),
    "catalog_stream_ingest": (streams.catalog_ingest, ["obj_ID"]),
    "hourly_load_counts": (streams.hourly_load_counts, ["window_start", "class_name"]),
    "distinct_labels": (images.tags, ["label"]),
    "label_families": (images.tag_families, ["family"]),
    "asset_map_audit": (images.mapping_audit, ["sample"]),
    "vote_profile_by_family": (images.vote_profile, ["family"]),
    "labeled_images_job": (images.labelled_index, ["path"]),
    "label_join_audit": (images.join_audit, None),
    "label_family_balance": (images.family_balance, ["family"]),
}

TABLES = ["photo_catalog", "image_files", "asset_map", "morphology_labels"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


def test_every_statement_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, sf001, duck, name):
    fn, key = JOBS[name]
    df = fn(spark, sf001)
    rows = [tuple(r) for r in df.collect()]
    ref = duck.execute(reference_sql()[name])
    ref_cols = [d[0] for d in ref.description]
    ref_rows = ref.fetchall()
    assert ref_cols == df.columns, f"{ref_cols} vs {df.columns}"
    assert_same_rows(rows, ref_rows, df.columns, key)
