"""Streaming jobs for laboratory readings, which can arrive late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coldfit.datasets import KEY, LABEL
from coldfit.functions.numeric import is_finite
from coldfit.operators.joins import choose_join_strategy
from coldfit.operators.merging import deduplicate_within_batches
from coldfit.operators.regression import LinearModel
from coldfit.sources.csv_lines import fingerprint
from coldfit.sources.outputs import Output, Version
from coldfit.sources.scratch import materialize, write_scratch
from coldfit.sources.tables import read_parquet
from coldfit.streaming.sinks import (
    publish_each_batch,
    read_keyed_table,
    upsert_into_table,
)

_MICROSECONDS_PER_DAY = 24 * 60 * 60 * 10**6


def start_label_upsert(
    readings: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Upsert each sample's latest valid reading and its count of valid readings.

    Readings are ordered by ``measured_at`` and then ``reading_id``, so a late arrival never overwrites a newer one.
    """
    latest = F.max(F.struct("measured_at", "reading_id", LABEL)).alias("latest")
    labels_df = (
        _clean_readings(readings)
        .groupBy(KEY)
        .agg(latest, F.count("*").alias("n_readings"))
    )
    flattened_df = labels_df.select(
        KEY, "latest.reading_id", "latest.measured_at", f"latest.{LABEL}", "n_readings"
    )
    return upsert_into_table(flattened_df, output, KEY, interval)


def read_labels(output: Output) -> DataFrame:
    """Read the table maintained by :func:`start_label_upsert`."""
    return read_keyed_table(output, KEY)


def cache_predictions(
    model: LinearModel, samples_path: str, output: Output
) -> DataFrame:
    """Return predictions for the stored samples, sorted by ID. Recompute only if the model or the files change."""

    def write_predictions(version: Version) -> None:
        scored_df = materialize(
            model.transform(read_parquet(output.spark, samples_path)).select(
                KEY, "prediction"
            )
        )
        version.write_table("predictions", scored_df.orderBy(KEY))

    inputs = {"model": model, **fingerprint(output.spark, samples_path)}
    return output.stage(inputs, write_predictions, resume=True).table("predictions")


def start_daily_error(
    readings: DataFrame,
    predictions: DataFrame,
    output: Output,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain error metrics per UTC measurement day for static ``predictions``, which has one row per sample.

    A late reading updates the day on which it was measured. Each micro-batch is aggregated to one row per
    sample and day before the join, to avoid skew from samples with many readings. Every micro-batch
    rereads the predictions within its ID range, so pass a table from :func:`cache_predictions`.
    """
    measured_micros = F.unix_micros("measured_at")
    received_micros = F.unix_micros("received_at")
    day = F.date_from_unix_date(
        F.floor(measured_micros / _MICROSECONDS_PER_DAY).cast("int")
    ).alias("measured_day")
    bias = F.col("mean") - F.col("prediction")
    totals = {
        "n_readings": F.col("n"),
        "n_late": F.col("late"),
        "error_sum": F.col("n") * bias,
        "squared_error_sum": F.col("n") * (F.col("variance") + bias * bias),
    }

    def write_batch(
        batch_df: DataFrame, previous: Version | None, version: Version
    ) -> None:
        per_sample_df = batch_df.groupBy(KEY, day).agg(
            F.count("*").alias("n"),
            F.count_if(received_micros - measured_micros > _MICROSECONDS_PER_DAY).alias(
                "late"
            ),
            F.avg(LABEL).alias("mean"),
            F.var_pop(LABEL).alias("variance"),
        )
        staged = write_scratch(per_sample_df)
        in_key_range = F.col(KEY).between(
            *staged.table.agg(F.min(KEY), F.max(KEY)).first()
        )
        joined_df = staged.table.hint(choose_join_strategy(staged)).join(
            predictions.filter(in_key_range).dropna(), KEY
        )
        subtotals_df = joined_df.select(
            "measured_day", *(total.alias(name) for name, total in totals.items())
        )
        if previous:
            subtotals_df = subtotals_df.unionByName(
                previous.table("daily").select(*subtotals_df.columns)
            )
        daily_df = subtotals_df.groupBy("measured_day").agg(
            *(F.sum(name).alias(name) for name in totals)
        )
        error_metrics = {
            "mean_error": F.col("error_sum") / F.col("n_readings"),
            "rmse": F.sqrt(F.col("squared_error_sum") / F.col("n_readings")),
        }
        version.write_table("daily", daily_df.withColumns(error_metrics))

    return publish_each_batch(_clean_readings(readings), output, write_batch, interval)


def read_daily_error(output: Output) -> DataFrame:
    """Read each day's reading count, count of readings received over 24 hours late, mean error and RMSE."""
    return (
        output.current()
        .table("daily")
        .select("measured_day", "n_readings", "n_late", "mean_error", "rmse")
    )


def _clean_readings(readings: DataFrame) -> DataFrame:
    """Return deduplicated readings with a sample ID, timestamp and finite value. Drop remarks before the shuffle."""
    valid_df = readings.filter(
        F.col(KEY).isNotNull() & F.col("measured_at").isNotNull() & is_finite(LABEL)
    )
    projected_df = valid_df.select(
        "reading_id", KEY, "measured_at", "received_at", LABEL
    )
    return deduplicate_within_batches(projected_df, "reading_id").dropDuplicates(
        ["reading_id"]
    )
