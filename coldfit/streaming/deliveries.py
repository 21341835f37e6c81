"""Streaming CSV ingestion, with a quarantine for invalid lines and running counts per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coldfit.functions.numeric import all_finite
from coldfit.sources.csv_ingest import (
    BLANK,
    HEADER,
    LOADED,
    REJECTED,
    STATUS_COLUMN,
    CsvLayout,
    IngestResult,
    classify_lines,
)
from coldfit.sources.outputs import Output
from coldfit.sources.tables import read_parquet, stream_parquet
from coldfit.streaming.sinks import append_to_table, read_keyed_table, upsert_into_table


def start_ingest(
    lines: DataFrame,
    layout: CsvLayout,
    required_columns: Sequence[str],
    output: Output,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start two queries: one appends typed rows and quarantined lines, the other counts them per file.

    The counts are streamed from the written table, so they stay consistent with it. A loaded row is
    *complete* if it has no missing values in ``required_columns``.
    """
    classified_df = classify_lines(lines, layout)
    ingest_query = append_to_table(
        classified_df, output, "lines", interval, partition_by=[STATUS_COLUMN]
    )
    if interval is None:
        ingest_query.awaitTermination()
        ingested_df = output.spark.read.schema(classified_df.schema).parquet(
            f"{output.path}/lines"
        )
        IngestResult(ingested_df).check_headers(strict=False)
    status = F.col(STATUS_COLUMN)
    ingested_stream = stream_parquet(
        output.spark, f"{output.path}/lines", classified_df.schema
    )
    stats_df = ingested_stream.groupBy("file_name").agg(
        F.count_if(status == LOADED).alias("n_loaded"),
        F.count_if((status == LOADED) & all_finite(required_columns)).alias(
            "n_complete"
        ),
        F.count_if(status == REJECTED).alias("n_rejected"),
        F.count_if(status.isin(HEADER, BLANK)).alias("n_skipped"),
    )
    return [
        ingest_query,
        upsert_into_table(stats_df, output / "account", "file_name", interval),
    ]


def read_delivery(output: Output) -> IngestResult:
    """Read the typed rows and quarantined lines ingested so far."""
    return IngestResult(read_parquet(output.spark, f"{output.path}/lines"))


def read_ingest_stats(output: Output) -> DataFrame:
    """Read the running counts of loaded, complete, rejected and skipped lines per file."""
    return read_keyed_table(output / "account", "file_name")
