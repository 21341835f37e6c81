"""Test parsing free-text chemical formulas and comparing them with element columns. The formulas here are synthetic."""

import math

import numpy as np
from pyspark.sql import functions as F

from coldfit.datasets import (
    CANDIDATES_SCHEMA,
    CANDIDATES_TABLE,
    COMPOSITIONS,
    ELEMENT_SYMBOLS,
    PROPERTIES,
)
from coldfit.functions.formulas import parse_formula
from coldfit.plans import candidates, quality
from coldfit.sources.local import from_local
from coldfit.sources.outputs import Output
from tests import brute_force as brute
from tests.awkward_data import START_TIME, write_files
from tests.comparing import to_pandas


def sample(sample_id, formula, label=None, **quantities):
    return [
        sample_id,
        *(quantities.get(name, 0.0) for name in COMPOSITIONS.features),
        label,
        formula,
    ]


def test_formulas_are_fully_parsed_or_rejected(spark):
    cases = {
        "YBa2Cu3O6.95": {"Y": 1, "Ba": 2, "Cu": 3, "O": 6.95},
        "  CoO2-δ": {"Co": 1, "O": 2},
        "CO2+x": {"C": 1, "O": 2},
        'Dy₀.₅₂O₇, "annealed in O2"' + "!" * 50_000: {"Dy": 0.52, "O": 7},
        "Eu0.8As1.75 (cracked, then (re)made)": {"Eu": 0.8, "As": 1.75},
        "Ba(OH)2": {"Ba": 1, "O": 2, "H": 2},
        "K(Fe(CN)6)0.5C": {"K": 1, "Fe": 0.5, "C": 4, "N": 3},
        "mgb2 ": {"Mg": 1, "B": 2},
        **dict.fromkeys(["yb6", "sico", "si1.02cr3"], "ambiguous"),
        **dict.fromkeys(
            ["La2-xSrxCuO4", "Nb-Ti", "Cu1.2.3", "", "Zz2", "coq"], "unreadable"
        ),
        **dict.fromkeys(["(Cu", "Cu)", "Cu()", "2Cu"], "unreadable"),
        None: "missing",
    }
    parsed_df = from_local(spark, {"text": list(cases)}).select(
        parse_formula(F.col("text"), ELEMENT_SYMBOLS)
    )
    for ((status, quantities),), expected in zip(parsed_df.collect(), cases.values()):
        composition = {
            symbol: amount
            for symbol, amount in zip(ELEMENT_SYMBOLS, quantities or [])
            if amount
        }
        assert (composition if status == "read" else status) == expected


def test_reports_each_mismatch_type(spark, tmp_path):
    rows = [
        sample(1, "CH3COOH", el_c=2.0, el_h=4.0, el_o=2.0),
        sample(2, "Nb3Sn", el_nb=30.0, el_ge=1.0),
        sample(3, "mgb2", el_mg=None, el_b=2.0, el_he=math.inf),
        sample(4, "Nb-Ti", el_nb=1.0, el_ti=1.0),
        sample(5, None, el_c=math.nan),
        sample(6, "yb6", el_y=1.0, el_b=6.0),
    ]
    write_files(tmp_path, COMPOSITIONS.table, COMPOSITIONS.layout.schema, rows)
    assert sorted(quality.formula_mismatches(spark, str(tmp_path)).collect()) == [
        (2, "differs", "el_ge", 0, 1),
        (2, "differs", "el_nb", 3, 30),
        (2, "differs", "el_sn", 1, 0),
        (3, "differs", "el_he", 0, None),
        (3, "differs", "el_mg", 1, None),
        (4, "unreadable", None, None, None),
        (5, "missing", None, None, None),
        (6, "ambiguous", None, None, None),
    ]


def test_supplied_data_mismatches_cover_all_missing_quantities_and_no_valid_ones(
    spark, supplied_dir
):
    rows = brute.table(supplied_dir, COMPOSITIONS.table)
    mismatches = to_pandas(quality.formula_mismatches(spark, supplied_dir))
    repairs = mismatches[mismatches["status"] == "differs"]
    unparsed = mismatches[mismatches["status"] != "differs"]
    rows = rows[~rows["sample_id"].isin(unparsed["sample_id"])]
    missing_cells = np.argwhere(~np.isfinite(rows[COMPOSITIONS.features].to_numpy()))
    assert (
        len(missing_cells)
        and mismatches["stored"].isna().all()
        and len(unparsed) < 0.03 * len(rows)
    )
    assert set(zip(repairs["sample_id"], repairs["feature"])) == {
        (rows["sample_id"].iloc[row_index], COMPOSITIONS.features[col_index])
        for row_index, col_index in missing_cells
    }


def test_novelty_job_compares_candidates_with_measured_samples(
    spark, as_if_large, tmp_path
):
    measured = [
        sample(1, "", 39.0, el_mg=1.0, el_b=2.0),
        sample(2, "", math.inf, el_mg=1.0000004, el_b=2.0),
        sample(3, "", 41.0, el_mg=1.0, el_b=2.1),
        sample(4, "", 20.0, el_mg=1.0, el_b=2.0, el_c=-1.0),
        sample(5, "", 99.0, el_mg=1.0, el_b=2.0, el_c=math.nan),
        sample(6, "", None, el_nb=3.0),
    ]
    formulas = [
        *enumerate(["MgB₂", "B4Mg", "Nb3", "MgB2C", "yb6", None, " what? "]),
        (0, "MgB₂"),
    ]
    write_files(tmp_path, COMPOSITIONS.table, COMPOSITIONS.layout.schema, measured)
    nulls = [None] * len(PROPERTIES.features)
    write_files(
        tmp_path,
        CANDIDATES_TABLE,
        CANDIDATES_SCHEMA,
        [[key, START_TIME, text, *nulls] for key, text in formulas],
    )

    result = sorted(
        candidates.candidate_novelty_job(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()
    )
    assert [row[2:] for row in result] == [
        (4, 41, 2),
        (4, 41, 0),
        (1, None, 1),
        (0, None, 0),
        *[(None,) * 3] * 3,
    ]
    assert result[0].quantities == measured[0][1:-2] and result[4].quantities is None
    version = Output(spark, f"{tmp_path}/out").current()
    assert version.table("quantities").columns == [
        "candidate_id",
        *COMPOSITIONS.features,
    ]
    quarantined = [
        (4, "yb6", "ambiguous"),
        (5, None, "missing"),
        (6, " what? ", "unreadable"),
    ]
    assert sorted(version.table("quarantine").collect()) == quarantined
