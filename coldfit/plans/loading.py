"""Queries that ingest CSV deliveries into typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from coldfit.datasets import (
    COMPOSITIONS,
    DATASETS,
    KEY,
    LABEL,
    PROPERTIES,
    Dataset,
    read_raw_lines,
)
from coldfit.functions.numeric import pack_columns
from coldfit.jobs.deliveries import run_ingest, run_upsert, run_validation
from coldfit.sources.csv_inference import infer_file_columns
from coldfit.sources.outputs import Output
from coldfit.sources.tables import read_table


def property_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the property files into a typed table, quarantine malformed lines, and return one row per valid line."""
    lines_df = read_raw_lines(spark, data_dir, PROPERTIES)
    delivery = run_ingest(
        lines_df, PROPERTIES.layout, Output.at(spark, output, "property-ingest")
    )
    return delivery.rows().select(
        KEY, "material_id", _packed_features(PROPERTIES), LABEL
    )


def composition_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the composition files into a typed table and quarantine malformed lines. Formulas are kept verbatim."""
    lines_df = read_raw_lines(spark, data_dir, COMPOSITIONS)
    delivery = run_ingest(
        lines_df, COMPOSITIONS.layout, Output.at(spark, output, "composition-ingest")
    )
    return delivery.rows().select(
        KEY, _packed_features(COMPOSITIONS), LABEL, "material"
    )


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate both deliveries and report rejected lines, with reasons, for the data provider."""
    lines_by_dataset = {
        dataset: read_raw_lines(spark, data_dir, dataset) for dataset in DATASETS
    }
    rejected_df = run_validation(
        lines_by_dataset, Output.at(spark, output, "validation")
    )
    return rejected_df.select(
        "dataset", "line_id", "file_name", "line_no", "reason", "bad_column"
    )


def property_delivery_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected samples into a copy of the property table, and return each row's merge outcome."""
    existing_df = read_table(spark, data_dir, PROPERTIES.table)
    lines_df = read_raw_lines(spark, data_dir, PROPERTIES)
    merged_df = run_upsert(
        existing_df,
        lines_df,
        PROPERTIES.layout,
        Output.at(spark, output, "property-upsert"),
    )
    return merged_df.select(
        KEY, "material_id", _packed_features(PROPERTIES), LABEL, "outcome"
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each composition file's column names and types, as if no schema were provided."""
    lines_df = read_raw_lines(spark, data_dir, COMPOSITIONS)
    return infer_file_columns(
        lines_df, first_name=KEY, width=len(COMPOSITIONS.layout.schema)
    )


def _packed_features(dataset: Dataset) -> Column:
    return pack_columns(dataset.features).alias("features")
