"""Test query results against equivalent reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from coldfit.plans import (
    candidates,
    load_reference_sql,
    exploration,
    loading,
    preparation,
    quality,
    streams,
)
from tests.comparing import assert_rows_equal

CASES = [
    (loading.property_csv_ingest, ["classified_lines", "loaded_properties"], None),
    (loading.composition_csv_ingest, ["classified_lines", "loaded_compositions"], None),
    (
        loading.csv_rejected_lines,
        ["classified_lines", "rejected_lines"],
        ["dataset", "line_id"],
    ),
    (
        loading.property_delivery_upsert,
        ["classified_lines", "merged_properties"],
        ["sample_id"],
    ),
    (
        loading.csv_scan,
        ["classified_lines", "inferred_columns"],
        ["file_name", "field_index"],
    ),
    (streams.stream_csv_ingest, ["classified_lines", "file_accounts"], ["file_name"]),
    (preparation.preview, ["preview"], ["sample_id"]),
    (preparation.drop_columns, ["drop_columns"], ["sample_id"]),
    (preparation.select_columns, ["select_columns"], ["sample_id"]),
    (preparation.select_features, ["select_features"], ["sample_id"]),
    (preparation.split_label, ["split_label"], ["sample_id"]),
    (preparation.assemble_features, ["assemble_features"], ["sample_id"]),
    (preparation.assemble_custom, ["assemble_custom"], ["sample_id"]),
    (preparation.scale_features, ["scale_features"], ["sample_id"]),
    (preparation.scale_custom, ["scale_custom"], ["sample_id", "feature"]),
    (quality.column_profile, ["column_profile"], ["dataset", "column_name"]),
    (
        quality.table_alignment_check,
        ["table_alignment_check"],
        ["sample_id", "problem"],
    ),
    (quality.lab_offsets, ["lab_offsets"], ["lab_id"]),
    (exploration.corr_matrix, ["corr_matrix"], ["feature_a", "feature_b"]),
    (exploration.box_stats, ["fenced_labels", "box_stats"], ["number_of_elements"]),
    (exploration.box_outliers, ["fenced_labels", "box_outliers"], ["sample_id"]),
    (
        exploration.feature_label_scatter,
        ["charted_points", "feature_label_scatter"],
        ["sample_id", "feature"],
    ),
    (
        exploration.feature_label_density,
        ["charted_points", "feature_label_density"],
        ["feature", "x_bin", "y_bin"],
    ),
    (exploration.element_label_profile, ["element_label_profile"], ["feature"]),
    (
        exploration.repeat_measurement_spread,
        ["repeat_measurement_spread"],
        ["material_id"],
    ),
    (candidates.candidate_feature_drift, ["candidate_feature_drift"], ["feature"]),
    (streams.stream_label_upsert, ["latest_labels"], ["sample_id"]),
]


@pytest.mark.parametrize(
    ("query", "sql", "keys"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_query_matches_reference_sql(spark, data_dir, query, sql, keys):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        expected = conn.sql(load_reference_sql(*sql)).to_arrow_table()
    assert expected.num_rows
    result = query(spark, data_dir)
    if keys:
        assert_rows_equal(result, expected, keys)
    else:
        assert sorted(map(repr, result.toArrow().to_pylist())) == sorted(
            map(repr, expected.to_pylist())
        )
