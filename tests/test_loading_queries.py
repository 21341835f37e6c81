"""Test the CSV queries against a character-by-character reference parser."""

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from coldfit.datasets import COMPOSITIONS, DATASETS, PROPERTIES
from coldfit.plans import loading
from coldfit.sources.csv_ingest import IngestResult
from coldfit.sources.outputs import Output
from tests import brute_force as brute
from tests.comparing import assert_rows_equal


def loaded_values(data_dir, dataset):
    return brute.classified_lines(data_dir, dataset).query("status == 'loaded'")[
        "values"
    ]


def as_property_row(values):
    return [
        *values[:2],
        [None if value is None else float(value) for value in values[2:-1]],
        values[-1],
    ]


def test_property_ingest_loads_valid_lines_and_records_counts_and_rejects(
    spark, data_dir, tmp_path
):
    rows = loading.property_csv_ingest(spark, data_dir, str(tmp_path)).collect()
    expected = map(as_property_row, loaded_values(data_dir, PROPERTIES))
    assert sorted(map(list, rows), key=repr) == sorted(expected, key=repr)

    version = Output(spark, str(tmp_path)).current()
    lines = brute.classified_lines(data_dir, PROPERTIES)
    assert version.load("tally") == {**lines["status"].value_counts(), "bad_headers": 0}
    ingest_result = IngestResult(version.table("lines"))
    assert ingest_result.rows().dtypes == list(
        zip(PROPERTIES.layout.schema.names, PROPERTIES.layout.types)
    )
    assert_rows_equal(ingest_result.rejected(), lines.query("status == 'rejected'"))


def test_composition_ingest_preserves_raw_formulas(spark, data_dir):
    rows = loading.composition_csv_ingest(spark, data_dir).collect()
    expected = [
        [values[0], values[1:-2], *values[-2:]]
        for values in loaded_values(data_dir, COMPOSITIONS)
    ]
    assert sorted(map(list, rows), key=repr) == sorted(expected, key=repr)


def test_rejected_lines_are_written_verbatim_with_reason(spark, data_dir, tmp_path):
    expected = pd.concat(
        brute.classified_lines(data_dir, dataset)
        .query("status == 'rejected'")
        .assign(dataset=dataset.name)
        for dataset in DATASETS
    )
    assert set(expected["reason"]) == {"bad_shape", "bad_id", "bad_number"}
    assert_rows_equal(
        loading.csv_rejected_lines(spark, data_dir, str(tmp_path)),
        expected,
        ["dataset", "line_id"],
    )
    assert_rows_equal(
        Output(spark, str(tmp_path)).current().table("rejected"),
        expected,
        ["dataset", "line_id"],
    )


def test_upsert_keeps_latest_export_per_sample(spark, data_dir):
    existing_rows = pq.read_table(f"{data_dir}/{PROPERTIES.table}.parquet").to_pylist()
    merged = {
        row["sample_id"]: [*as_property_row(list(row.values())), "kept"]
        for row in existing_rows
    }
    existing_ids = set(merged)
    for values in brute.read_ingested_rows(data_dir, PROPERTIES).sort_values(
        ["exported_at", "line_id"]
    )["values"]:
        merged[values[0]] = [
            *as_property_row(values),
            "updated" if values[0] in existing_ids else "inserted",
        ]
    result = loading.property_delivery_upsert(spark, data_dir)
    assert_rows_equal(
        result, pa.table(list(zip(*merged.values())), names=result.columns), tolerance=0
    )


def test_scan_infers_schema_per_file(spark, data_dir):
    expected = []
    for file_name, lines in (
        brute.classified_lines(data_dir, COMPOSITIONS)
        .sort_values("line_id")
        .groupby("file_name")
    ):
        header = next(iter(lines.query("status == 'header'")["fields"]), [None] * 89)
        for index, fields in enumerate(
            zip(*lines.query("status != 'header'")["fields"].dropna())
        ):
            non_null = [field for field in fields if field not in brute.NULL_TOKENS]
            if all(brute.parse_value(field, "bigint") is not None for field in fields):
                dtype = "bigint"
            else:
                dtype = (
                    "double"
                    if all(brute.parse_value(f, "double") is not None for f in non_null)
                    else "string"
                )
            expected.append(
                (
                    file_name,
                    index,
                    header[index],
                    len(fields),
                    len(fields) - len(non_null),
                    dtype,
                )
            )
    result = loading.csv_scan(spark, data_dir)
    assert_rows_equal(
        result,
        pd.DataFrame(expected, columns=result.columns),
        ["file_name", "field_index"],
    )
