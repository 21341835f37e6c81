"""Test imputation and label repair against pandas reference implementations."""

import numpy as np
import pandas as pd

from coldfit.datasets import LABEL, PROPERTIES, READINGS_SCHEMA, READINGS_TABLE
from coldfit.plans import quality
from coldfit.sources.outputs import Output
from tests import brute_force as brute
from tests.awkward_data import START_TIME, write_files
from tests.comparing import assert_rows_equal

FEATURES = PROPERTIES.features


def test_imputation_uses_material_median_with_global_fallback(
    spark, data_dir, tmp_path
):
    pdf = brute.table(data_dir, PROPERTIES.table).set_index("sample_id")
    values = pdf[FEATURES].astype(float).where(np.isfinite)
    material_medians = values.groupby(pdf["material_id"]).transform("median")
    imputed = values.fillna(material_medians).fillna(values.median())
    expected = [
        (
            key,
            name,
            imputed.at[key, name],
            "table" if np.isnan(material_medians.at[key, name]) else "material",
        )
        for name in FEATURES
        for key in values.index[values[name].isna()]
    ]
    result = quality.impute_features(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        result, pd.DataFrame(expected, columns=result.columns), ["sample_id", "feature"]
    )

    output_df = Output(spark, str(tmp_path)).current().table("completed")
    assert output_df.columns == PROPERTIES.layout.schema.names
    assert_rows_equal(output_df.select("sample_id", *FEATURES), imputed.reset_index())


def test_labels_are_filled_and_corrected_from_readings(spark, data_dir, tmp_path):
    readings = brute.finite_rows(
        brute.table(data_dir, READINGS_TABLE).drop_duplicates("reading_id"), [LABEL]
    )
    reading_stats = readings.groupby("sample_id")[LABEL].agg(
        n_readings="size", lab_temp="median"
    )
    pdf = brute.table(data_dir, PROPERTIES.table)[["sample_id", LABEL]].join(
        reading_stats, on="sample_id"
    )
    stored_temp = brute.finite_or_nan(pdf[LABEL])
    lab_temp = pdf["lab_temp"]
    conditions = [
        lab_temp.isna(),
        np.isnan(stored_temp),
        (lab_temp > 0) & ((stored_temp / lab_temp).round(9) > 5),
    ]
    outcome = np.select(conditions, ["unread", "filled", "corrected"], "kept")
    is_changed = np.isin(outcome, ["filled", "corrected"])
    expected = pdf.fillna({"n_readings": 0}).assign(
        stored_temp=stored_temp, outcome=outcome
    )
    expected[LABEL] = np.where(is_changed, lab_temp, stored_temp)
    assert len(set(outcome)) == 4
    assert_rows_equal(
        quality.label_repair_job(spark, data_dir, str(tmp_path)), expected
    )

    version = Output(spark, str(tmp_path)).current()
    assert_rows_equal(version.table("changes"), expected[is_changed])
    repaired = (
        version.table("repaired")
        .toPandas()
        .set_index("sample_id", drop=False)
        .loc[expected["sample_id"]]
    )
    assert list(repaired) == PROPERTIES.layout.schema.names
    np.testing.assert_allclose(brute.finite_or_nan(repaired[LABEL]), expected[LABEL])


def test_outlier_label_affects_mean_offset_but_not_median(spark, tmp_path):
    labels = [100.0, 10.0, 10.0, 10.0, 10.0]
    samples = [
        [key, key, *[1] * len(FEATURES), label] for key, label in enumerate(labels)
    ]
    write_files(tmp_path, PROPERTIES.table, PROPERTIES.layout.schema, samples)
    readings = [[key, key, 1, START_TIME, START_TIME, 11.0, None] for key in range(5)]
    write_files(tmp_path, READINGS_TABLE, READINGS_SCHEMA, readings)
    offsets = quality.lab_offsets(spark, str(tmp_path)).first()
    assert (offsets.mean_offset, offsets.median_offset) == (-17, 1)
