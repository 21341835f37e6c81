"""Test derived features, frequent element sets and family separation against brute-force references."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd

from coldfit.datasets import COMPOSITIONS, ELEMENTS_TABLE, LABEL
from coldfit.plans import components, exploration, preparation
from tests import brute_force as brute
from tests.awkward_data import write_files
from tests.comparing import assert_rows_equal

ELEMENTS = COMPOSITIONS.features


def test_atomic_number_statistics(spark, data_dir):
    def entropy(terms):
        return -np.sum(terms / terms.sum() * np.log(terms / terms.sum()))

    numbers = (
        brute.table(data_dir, ELEMENTS_TABLE)
        .set_index("feature")["atomic_number"]
        .reindex(ELEMENTS)
        .to_numpy()
    )
    rows = brute.table(data_dir, COMPOSITIONS.table)
    expected = []
    for sample_id, amounts in zip(rows["sample_id"], rows[ELEMENTS].to_numpy(float)):
        present = (amounts > 0) & (numbers > 0)
        expected_row = (
            [sample_id, present.sum()] if np.isfinite(amounts).all() else [sample_id]
        )
        if len(expected_row) > 1 and present.any():
            t = numbers[present]
            w = amounts[present] / amounts[present].sum()
            expected_row += [
                t.mean(),
                w @ t,
                np.prod(t ** (1 / len(t))),
                np.prod(t**w),
                entropy(t),
                entropy(w * t),
            ]
            expected_row += [
                np.ptp(t),
                np.ptp(w * t),
                t.std(),
                np.sqrt(w @ (t - w @ t) ** 2),
            ]
        expected.append(expected_row)
    result = preparation.derive_element_statistics(spark, data_dir)
    assert_rows_equal(result, pd.DataFrame(expected, columns=result.columns))


def test_frequent_sets_on_supplied_data(spark, supplied_dir):
    assert_frequent_sets(spark, supplied_dir)


def test_frequent_sets_at_min_support_with_edge_case_rows(spark, as_if_large, tmp_path):
    # With 200 finite rows, two occurrences exactly meet the 1% minimum support and one falls below it.
    amounts = [
        *[[1, 2]] * 150,
        *[[0, 1, -1, 3]] * 40,
        *[[]] * 7,
        *[[1] * 5] * 2,
        [0] * 5 + [1, 1],
        [1, 1, None],
    ]
    rows = [
        [
            sample_id,
            *values,
            *[0] * (len(ELEMENTS) - len(values)),
            [float(sample_id), None, np.inf][sample_id % 3],
            "",
        ]
        for sample_id, values in enumerate(amounts)
    ]
    write_files(tmp_path, COMPOSITIONS.table, COMPOSITIONS.layout.schema, rows)
    assert_frequent_sets(spark, str(tmp_path))


def assert_frequent_sets(spark, data_dir):
    rows = brute.complete(data_dir, COMPOSITIONS)
    labels_by_itemset = defaultdict(list)
    present = rows[ELEMENTS].to_numpy() > 0
    for element_mask, label in zip(present, brute.finite_or_nan(rows[LABEL])):
        for size in (2, 3, 4):
            for itemset in combinations(np.flatnonzero(element_mask), size):
                labels_by_itemset[itemset].append(label)
    element_support = present.mean(axis=0)
    expected = [
        (
            ",".join(ELEMENTS[i] for i in itemset),
            len(itemset),
            len(labels),
            lift,
            pd.Series(labels).mean(),
        )
        for itemset, labels in labels_by_itemset.items()
        if 100 * len(labels) >= len(rows)
        and (lift := len(labels) / len(rows) / element_support[list(itemset)].prod())
    ]
    result = exploration.frequent_element_sets(spark, data_dir)
    assert_rows_equal(result, pd.DataFrame(expected, columns=result.columns))


def test_family_separation_matches_pairwise_auc(spark, data_dir):
    rows = brute.complete(data_dir, COMPOSITIONS)
    present, expected = rows[ELEMENTS] > 0, []
    families = {
        "cuprate": present["el_o"] & present["el_cu"],
        "iron_based": present["el_as"] & present["el_fe"],
        "fullerene": present["el_c"] & (present["el_k"] | present["el_rb"]),
    }
    for component, scores in enumerate(brute.pca(rows, ELEMENTS).scores(rows).T):
        for family, is_member in families.items():
            concordance = (
                1
                + np.sign(
                    np.subtract.outer(scores[is_member], scores[~is_member]).round(12)
                )
            ) / 2
            metrics = (
                (scores[is_member].mean(), concordance.mean())
                if concordance.size
                else (np.nan, np.nan)
            )
            expected.append((family, component, is_member.sum(), *metrics))
    result = components.pca_family_separation(spark, data_dir)
    assert_rows_equal(
        result, pd.DataFrame(expected, columns=result.columns), ["family", "component"]
    )
