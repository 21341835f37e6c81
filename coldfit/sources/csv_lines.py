"""Read CSV files into a DataFrame with one row per line, the input to all CSV processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldfit.session import estimate_parallelism, tune_for_wide_rows
from coldfit.sources.files import HadoopFileSystem
from coldfit.sources.tables import read_parquet

# line_id is unique and increasing within a file; line_no is 1-based; raw_line has only its line feed removed.
LINES_SCHEMA = (
    StructType()
    .add("line_id", "long")
    .add("file_name", "string")
    .add("line_no", "integer")
    .add("exported_at", "timestamp")
    .add("raw_line", "string")
)

# Metadata key on line_no for lines read directly from files. The column is null until add_line_numbers fills it in.
_FROM_FILES_KEY = "from_files"
# monotonically_increasing_id stores the partition ID above this many low-order bits.
_PARTITION_ID_SHIFT = 33
_ROW_GROUP_BYTES = 64 * 2**20
_MIN_BYTES_PER_TASK = 64 * 2**10


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a Parquet table if ``path`` ends in ``.parquet``, otherwise from CSV files.

    Parsing a line costs far more than shuffling it, so a table too small to give every core a row group
    is repartitioned across the cores. Larger tables keep their partitioning.
    """
    if not path.rstrip("/").endswith(".parquet"):
        return read_file_lines(spark, path)
    lines = read_parquet(spark, path)
    n_bytes = HadoopFileSystem(spark, path).size(path)
    n_cores = estimate_parallelism(spark)
    n_partitions = min(n_cores, n_bytes // _MIN_BYTES_PER_TASK)
    return (
        lines.repartition(n_partitions, "line_id")
        if n_partitions > 1 and n_bytes < n_cores * _ROW_GROUP_BYTES
        else lines
    )


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at a path or glob in a single scan. ``exported_at`` is the file's modification time.

    A large file is read in ordered splits by many tasks, none of which knows its starting line number. ``line_id``
    therefore encodes the partition ID and row offset, and ``line_no`` is computed later by :func:`add_line_numbers`.
    """
    tune_for_wide_rows(spark)
    return spark.read.text(path, lineSep="\n").select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("int").alias("line_no", metadata={_FROM_FILES_KEY: True}),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        F.col("value").alias("raw_line"),
    )


def is_from_files(lines: DataFrame) -> bool:
    """Return whether the lines, raw or classified, were read by :func:`read_file_lines`."""
    return _FROM_FILES_KEY in lines.schema["line_no"].metadata


def add_line_numbers(subset_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Populate ``line_no`` for a subset of ``lines``. For the rest, only counts per file and partition are shuffled."""
    if not is_from_files(lines):
        return subset_df
    partition_id = F.shiftright("line_id", _PARTITION_ID_SHIFT)
    by_split = lines.groupBy("file_name", partition_id.alias("_task"))
    split_stats_df = by_split.agg(
        F.count("*").alias("n"), F.max("line_id").alias("last")
    )
    offset = F.sum("n").over(Window.partitionBy("file_name").orderBy("_task")) - F.col(
        "last"
    )
    offsets_df = split_stats_df.select(
        "file_name", "_task", offset.alias("_shift")
    ).hint("merge")
    joined_df = subset_df.withColumn("_task", partition_id).join(
        offsets_df, ["file_name", "_task"]
    )
    return joined_df.withColumn(
        "line_no", (F.col("line_id") + F.col("_shift")).cast("int")
    ).select(subset_df.columns)


def fingerprint(spark: SparkSession, path: str) -> dict[str, object]:
    """Hash the file listing at ``path`` to detect added, removed or rewritten files. No content is read."""
    listing_df = spark.read.format("binaryFile").load(path)
    digest = listing_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return {"path": path, "listing": digest}
