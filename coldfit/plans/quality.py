"""Data quality checks within and across tables, plus cleaning jobs, to run before relying on a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldfit.datasets import (
    COMPOSITIONS,
    DATASETS,
    ELEMENT_COUNT,
    ELEMENT_SYMBOLS,
    KEY,
    LABEL,
    PROPERTIES,
    READINGS_TABLE,
    read_samples,
)
from coldfit.functions.formulas import READ, parse_formula
from coldfit.functions.numeric import (
    all_finite,
    finite_or_null,
    is_finite,
    name_at,
    pack_columns,
    positive_positions,
)
from coldfit.jobs.cleaning import run_imputation, run_label_repair
from coldfit.operators.columns import union_tables
from coldfit.operators.joins import sort_merge_join
from coldfit.operators.profiling import profile_columns
from coldfit.operators.quantiles import exact_medians
from coldfit.sources.outputs import Output
from coldfit.sources.scratch import materialize
from coldfit.sources.tables import read_table

# Absolute tolerance for comparing a quantity parsed from a formula with the stored value.
QUANTITY_TOLERANCE = 1e-6


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feature and label in both tables: invalid values, zeros, range and spread."""
    profiles = {}
    for dataset in DATASETS:
        df, features = read_samples(spark, data_dir, dataset)
        profiles[dataset.name] = profile_columns(df, [*features, LABEL])
    return union_tables("dataset", profiles)


def table_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report samples that are missing from one table, or whose label or element count differs between the two."""
    properties = read_samples(spark, data_dir, PROPERTIES).rows
    compositions, elements = read_samples(spark, data_dir, COMPOSITIONS)
    element_count = F.when(
        all_finite(elements), F.array_size(positive_positions(elements))
    ).alias(ELEMENT_COUNT)
    left_df = properties.select(
        KEY, F.struct(finite_or_null(LABEL), ELEMENT_COUNT).alias("stated")
    )
    right_df = compositions.select(
        KEY, F.struct(finite_or_null(LABEL), element_count).alias("found")
    )
    left, right = F.col("stated"), F.col("found")
    is_matched = left.isNotNull() & right.isNotNull()
    checks = {
        "only_in_properties": right.isNull(),
        "only_in_compositions": left.isNull(),
        "label_differs": left[LABEL] != right[LABEL],
        "label_one_sided": is_matched & (left[LABEL].isNull() != right[LABEL].isNull()),
        "element_count_differs": left[ELEMENT_COUNT] != right[ELEMENT_COUNT],
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return left_df.join(right_df, KEY, "full").select(
        KEY, F.explode(failed_checks).alias("problem")
    )


def formula_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report element quantities that differ between a sample's formula (``stated``) and its columns (``stored``).

    Mismatches have the ``status`` "differs". A non-finite stored quantity is returned as null, and ``stated`` can be
    used to repair it. A missing, unreadable or ambiguous formula produces a single row with that status and no
    repair value.
    """
    df = read_table(spark, data_dir, COMPOSITIONS.table)
    elements = COMPOSITIONS.features
    parsed = parse_formula(F.col("material"), ELEMENT_SYMBOLS).alias("reading")
    status = F.col("reading.status")
    stated = F.col("reading.quantities")
    stored = F.col("stored")

    def index_if_mismatched(quantity: Column, index: Column) -> Column:
        return F.when(
            F.abs(quantity - stored[index]) <= QUANTITY_TOLERANCE, None
        ).otherwise(index)

    # Compare element by element only for the few samples whose arrays are not exactly equal.
    mismatched = F.array_compact(F.transform(stated, index_if_mismatched))
    indices = F.when(status != READ, F.array(F.lit(None).cast("int"))).when(
        ~stated.eqNullSafe(stored), mismatched
    )
    mismatches_df = df.select(
        KEY, parsed, pack_columns(elements).alias("stored")
    ).withColumn("at", F.explode(indices))
    return mismatches_df.select(
        KEY,
        F.when(status == READ, "differs").otherwise(status).alias("status"),
        name_at(elements, F.col("at")).alias("feature"),
        F.get(stated, "at").alias("stated"),
        F.get(stored, "at").alias("stored"),
    ).withColumn("stored", finite_or_null("stored"))


def lab_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each laboratory's offset (reading minus stored label): the mean, its standard error and the median.

    Readings are averaged per sample first, so a calibration sample has the same weight as any other and enters
    the join as one row per laboratory. A mistyped stored label shifts the mean but barely affects ``median_offset``.
    """
    readings = read_table(spark, data_dir, READINGS_TABLE).filter(is_finite(LABEL))
    sample_means = (
        readings.select("reading_id", "lab_id", KEY, LABEL)
        .dropna()
        .distinct()
        .groupBy("lab_id", KEY)
        .agg(F.count("*").alias("readings"), F.avg(LABEL).alias("read"))
    )
    labels = (
        read_table(spark, data_dir, PROPERTIES.table)
        .filter(is_finite(LABEL))
        .select(KEY, LABEL)
    )
    joined_df = sort_merge_join(sample_means, labels, KEY)
    offsets = materialize(
        joined_df.select(
            "lab_id", "readings", (F.col("read") - F.col(LABEL)).alias("offset")
        )
    )
    means = offsets.groupBy("lab_id").agg(
        F.sum("readings").alias("n_readings"),
        F.count("*").alias("n_samples"),
        F.avg("offset").alias("mean_offset"),
        (F.stddev_samp("offset") / F.sqrt(F.count("*"))).alias("std_error"),
    )
    medians = exact_medians(offsets, ["lab_id"], "offset").select(
        "lab_id", F.col("median").alias("median_offset")
    )
    return sort_merge_join(means, medians, "lab_id")


def impute_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing properties with the material's median, or else the global one; return a row per missing value."""
    samples = read_table(spark, data_dir, PROPERTIES.table)
    return run_imputation(samples, Output.at(spark, output, "imputation")).table(
        "replacements"
    )


def label_repair_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair missing and implausibly large labels from laboratory readings; return each sample's outcome."""
    samples, readings = (
        read_table(spark, data_dir, name) for name in (PROPERTIES.table, READINGS_TABLE)
    )
    return run_label_repair(
        samples, readings, Output.at(spark, output, "label-repair")
    ).table("review")
