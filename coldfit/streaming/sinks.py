"""Exactly-once sinks and helpers for starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coldfit.operators.joins import choose_join_strategy
from coldfit.operators.merging import get_first_row_per_key
from coldfit.session import estimate_parallelism, temporary_defaults
from coldfit.sources.outputs import Output, Version
from coldfit.sources.scratch import write_scratch

# A keyed table is compacted into a new snapshot once its deltas exceed this fraction of the snapshot's rows.
CHANGES_PER_SNAPSHOT = 0.25
# Below that threshold, the deltas are compacted into one layer whenever there are this many of them.
MOST_LAYERS = 16

_MIN_STATE_PARTITIONS = 8
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_to_table(
    stream: DataFrame,
    output: Output,
    name: str,
    interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table in ``output``. The sink's metadata log hides uncommitted files.

    As with all other streams, an ``interval`` such as ``"1 minute"`` keeps the query running.
    Without one, the query processes the data available at startup and then stops.
    """
    writer = stream.writeStream.format("parquet").option(
        "path", f"{output.path}/{name}"
    )
    return _start_query(
        writer.partitionBy(*partition_by) if partition_by else writer, output, interval
    )


def publish_each_batch(
    stream: DataFrame,
    output: Output,
    write_batch: Callable[[DataFrame, Version | None, Version], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Publish one version per micro-batch, written by ``write_batch(batch_df, previous, version)``.

    Spark may replay the last micro-batch after a restart. If it is already published, it is not written again.
    """
    previous = output.latest()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal previous
        published_id = previous.load("batch")["id"] if previous else -1
        if published_id > batch_id:
            raise RuntimeError(
                f"{output.path} is ahead of its checkpoint; start over in a new folder."
            )
        if published_id == batch_id:
            # Upstream stateful operators commit their state only if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
            return
        with output.publish(after=previous) as version:
            write_batch(batch_df, previous, version)
            version.save("batch", {"id": batch_id})
        previous = version

    return _start_query(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        output,
        interval,
    )


def upsert_into_table(
    updates: DataFrame, output: Output, key: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table with one row per ``key``; read it with :func:`read_keyed_table`.

    Each micro-batch writes only its changed rows, as a delta. Deltas are compacted into the snapshot once they are large
    relative to it, which bounds write amplification. Each version lists the versions that hold its data in ``layers``.
    """
    if output.latest() is None:
        with output.publish() as initial_version:
            initial_version.declare_table("rows", updates.schema)
            initial_version.save("layers", {initial_version.name: 0})
            initial_version.save("batch", {"id": -1})

    def write_batch(batch_df: DataFrame, previous: Version, version: Version) -> None:
        staged, layers = write_scratch(batch_df), previous.load("layers")
        snapshot, *deltas = layers
        df = staged.table
        delta_dfs = (output.version(name).table("rows") for name in deltas)
        if (
            staged.n_rows + sum(layers[name] for name in deltas)
            > CHANGES_PER_SNAPSHOT * layers[snapshot]
        ):
            df, layers = (
                _get_latest_rows(
                    [output.version(snapshot).table("rows"), *delta_dfs, df], key
                ),
                {},
            )
        elif len(deltas) >= MOST_LAYERS:
            df, layers = _get_latest_rows([*delta_dfs, df], key), {
                snapshot: layers[snapshot]
            }
        version.save(
            "layers", {**layers, version.name: version.write_table("rows", df).count()}
        )

    return publish_each_batch(
        updates, output, write_batch, interval, output_mode="update"
    )


def read_keyed_table(output: Output, key: str) -> DataFrame:
    """Read the current rows of a table written by :func:`upsert_into_table`. Small deltas avoid a snapshot shuffle."""
    snapshot_df, *delta_dfs = (
        output.version(name).table("rows") for name in output.current().load("layers")
    )
    if not delta_dfs:
        return snapshot_df
    updates = write_scratch(_get_latest_rows(delta_dfs, key))
    unchanged_df = snapshot_df.join(
        updates.table.select(key).hint(choose_join_strategy(updates)), key, "left_anti"
    )
    return unchanged_df.unionByName(updates.table)


def _get_latest_rows(layers: Sequence[DataFrame], key: str) -> DataFrame:
    union_df = reduce(
        DataFrame.unionByName,
        (
            layer.withColumn("_layer", F.lit(index))
            for index, layer in enumerate(layers)
        ),
    )
    return get_first_row_per_key(union_df, key, [F.desc("_layer")]).drop("_layer")


def _start_query(
    writer: DataStreamWriter, output: Output, interval: str | None
) -> StreamingQuery:
    spark = output.spark
    # Every micro-batch opens every state partition, so a new query defaults to one partition per core.
    n_partitions = max(estimate_parallelism(spark), _MIN_STATE_PARTITIONS)
    settings = {
        **_ROCKSDB_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(n_partitions),
    }
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with temporary_defaults(spark, settings):
        return triggered_writer.option(
            "checkpointLocation", f"{output.path}/_checkpoint"
        ).start()
