"""Jobs that ingest, validate and upsert incoming CSV files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldfit.datasets import Dataset
from coldfit.operators.columns import select_columns, union_tables
from coldfit.operators.merging import get_first_row_per_key, write_matched_keys, upsert
from coldfit.sources.csv_ingest import (
    LOADED,
    CsvLayout,
    IngestResult,
    classify_lines,
    ingest,
)
from coldfit.sources.outputs import Output


def run_ingest(
    lines_df: DataFrame, layout: CsvLayout, output: Output, strict_headers: bool = False
) -> IngestResult:
    """Ingest CSV lines and publish the typed rows and quarantined lines together. A rerun replaces both."""
    with output.publish() as version:
        return ingest(lines_df, layout, version, strict_headers)


def run_validation(
    lines_by_dataset: Mapping[Dataset, DataFrame], output: Output
) -> DataFrame:
    """Publish each dataset's ``rejected`` lines with their raw text and rejection reason, without loading any rows."""
    rejected_by_dataset = {
        dataset.name: IngestResult(classify_lines(lines_df, dataset.layout)).rejected()
        for dataset, lines_df in lines_by_dataset.items()
    }
    return output.publish_table(
        "rejected", union_tables("dataset", rejected_by_dataset)
    )


def run_upsert(
    existing_df: DataFrame,
    lines_df: DataFrame,
    layout: CsvLayout,
    output: Output,
    strict_headers: bool = False,
) -> DataFrame:
    """Upsert CSV lines and publish the ``merged`` table, partitioned by ``outcome``, and the ``replaced`` row count.

    Incoming lines are deduplicated by key, keeping the latest export and breaking ties by highest line ID. The
    existing table is not modified and the result is published atomically, so an interrupted run is safe to retry.
    """
    existing_df = select_columns(existing_df, layout.schema.names)
    with output.publish() as version:
        incoming_df = ingest(lines_df, layout, version, strict_headers).rows(
            with_origin=True
        )
        latest_df = get_first_row_per_key(
            incoming_df, layout.key, [F.desc("exported_at"), F.desc("line_id")]
        )
        # Duplicates do not affect key matching, so only the upsert itself needs the deduplicated rows.
        matched_keys = write_matched_keys(
            existing_df, incoming_df, layout.key, version.load("tally")[LOADED]
        )
        version.save("replaced", {"rows": matched_keys.n_rows})
        return version.write_table(
            "merged",
            upsert(existing_df, latest_df, layout.key, matched_keys),
            partition_by=["outcome"],
        )
