"""Generate a small edge-case dataset for the tests. All data is synthetic, including the corrupt lines.

Tables span multiple files. A third of the rows share one hot key; ids can be negative or exceed 32 bits; one
feature is constant and one has a mean a million times its standard deviation; values include null, NaN and infinity.
"""

from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from coldfit import datasets
from coldfit.datasets import COMPOSITIONS, PROPERTIES
from coldfit.sources.csv_lines import LINES_SCHEMA

NUM_SAMPLES = 1200
CONSTANT_FEATURE = "range_fie"
OFFSET_FEATURE = "mean_density"
START_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)

_BAD_VALUES = [None, np.nan, np.inf, -np.inf]
_FORMULAS = [
    None,
    " Ba1Cu2 ",
    'Y1, "sharp"',
    "Dy₀.₅O₇",
    "back\\slash'",
    "#1",
    "x" * 20_000 + '"',
]
_BAD_NUMBERS = [
    "12.4 K",
    "3,75",
    "１２",
    "−1",
    "1e999",
    "Infinity",
    "1d",
    "0x1p3",
    " NA",
    " ",
    "1.2.3",
    "\t1",
    "-",
]
_GOOD_NUMBERS = [
    "NA",
    "N/A",
    "NaN",
    "NULL",
    "",
    " 1.5 ",
    "+2",
    "-.5",
    "3.",
    "1E-2",
    "15e-001",
]


def write_files(data_dir, name, schema, rows, files=3):
    """Write rows to a multi-file Parquet table and return its path."""
    path = data_dir / f"{name}.parquet"
    path.mkdir(exist_ok=True)
    arrow_schema = to_arrow_schema(schema)
    num_existing = len(list(path.iterdir()))
    for part, indices in enumerate(
        np.array_split(np.arange(len(rows)), files), num_existing
    ):
        records = [dict(zip(arrow_schema.names, rows[i], strict=True)) for i in indices]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), path / f"part-{part}.parquet"
        )
    return str(path)


def write_edge_case_data(data_dir):
    rng = np.random.default_rng(7)
    ids = np.concatenate(
        [np.arange(-300, 0), np.arange(600) * 3, 2**40 + np.arange(300)]
    ).tolist()
    materials = np.where(
        rng.random(NUM_SAMPLES) < 1 / 3, 0, rng.integers(1, NUM_SAMPLES, NUM_SAMPLES)
    )
    latent = rng.normal(size=(NUM_SAMPLES + 150, 7)) * [3, 2.4, 2, 1.6, 1.2, 0.5, 0.3]
    features = _generate_property_features(rng, latent)
    quantities = _generate_quantities(rng, latent)[materials]
    signal = 40 + latent[materials, :3] @ [4, -3, 2] + quantities[:, :20].sum(axis=1)
    labels = np.round(signal + rng.normal(0, 4, NUM_SAMPLES)) * np.where(
        rng.random(NUM_SAMPLES) < 0.01, 10, 1
    )

    properties = [
        [
            key,
            None if rng.random() < 0.05 else int(material) - 7,
            *_inject_bad_values(rng, features[material]),
            _maybe_corrupt_label(rng, y),
        ]
        for key, material, y in zip(ids, materials, labels)
    ]
    compositions = [
        [
            key,
            *_inject_bad_values(rng, sample_quantities.tolist()),
            _maybe_corrupt_label(rng, y + (rng.random() < 0.02)),
            _FORMULAS[key % 20 % 7],
        ]
        for key, sample_quantities, y in zip(ids, quantities, labels)
    ]
    for dataset, rows in (
        (PROPERTIES, properties[5:]),
        (COMPOSITIONS, compositions[-6::-1]),
    ):
        write_files(data_dir, dataset.table, dataset.layout.schema, rows)
        write_files(
            data_dir,
            dataset.lines_table,
            LINES_SCHEMA,
            _generate_csv_lines(rng, dataset.layout, rows),
        )

    candidate_materials = [*range(NUM_SAMPLES, NUM_SAMPLES + 150), *[0] * 60]
    candidates = [
        [
            i - 50,
            START_TIME + timedelta(hours=i),
            _FORMULAS[i % 6],
            *_inject_bad_values(rng, features[material]),
        ]
        for i, material in enumerate(candidate_materials)
    ]
    write_files(
        data_dir,
        datasets.CANDIDATES_TABLE,
        datasets.CANDIDATES_SCHEMA,
        _add_duplicates(rng, candidates),
    )
    write_files(
        data_dir,
        datasets.READINGS_TABLE,
        datasets.READINGS_SCHEMA,
        _add_duplicates(rng, _generate_readings(rng, ids)),
    )
    elements = [
        {
            "feature": f"el_{symbol.lower()}",
            "symbol": symbol,
            "atomic_number": i,
            "element_class": f"class {i % 4}",
        }
        for i, symbol in enumerate([*datasets.ELEMENT_SYMBOLS, "Zz"], 1)
        if i % 9
    ]
    pq.write_table(
        pa.Table.from_pylist(elements), data_dir / f"{datasets.ELEMENTS_TABLE}.parquet"
    )


def _generate_property_features(rng, latent):
    names = PROPERTIES.features
    values = latent @ rng.normal(size=(7, len(names))) + rng.normal(
        0, 0.4, (len(latent), len(names))
    )
    values = np.round(values, 2) * 10.0 ** rng.integers(-2, 4, len(names))
    values[:, names.index(CONSTANT_FEATURE)] = 0.1
    values[:, names.index(OFFSET_FEATURE)] = 1e6 + rng.normal(size=len(latent))
    counts = np.clip(np.round(4 + latent[:, 0] / 2), 1, 12).astype(int).tolist()
    return [[count, *rest] for count, rest in zip(counts, values[:, 1:].tolist())]


def _generate_quantities(rng, latent):
    scores = latent @ rng.normal(size=(7, 86)) / 4 + rng.normal(size=(len(latent), 86))
    quantities = np.round(np.maximum(scores - 1.3, 0), 1)
    quantities[:, [1, 9, 17]] = 0
    quantities[::97] = 0
    quantities[1::97, 20:] += 0.5
    return quantities


def _inject_bad_values(rng, values):
    values = list(values)
    if rng.random() < 0.04:
        values[rng.integers(1, len(values))] = _BAD_VALUES[rng.integers(4)]
    if rng.random() < 0.01:
        values[0] = None
    return values


def _maybe_corrupt_label(rng, value):
    return _BAD_VALUES[rng.integers(4)] if rng.random() < 0.04 else float(value)


def _add_duplicates(rng, rows):
    rows = [*rows, *rows[::9], *[rows[3]] * (len(rows) // 2)]
    return [rows[i] for i in rng.permutation(len(rows))]


def _generate_readings(rng, ids):
    rows = []
    for i in range(1500):
        sample_id = (
            [ids[20], int(rng.choice(ids)), int(rng.choice(ids))][i % 3]
            if i % 50
            else [None, 1][i % 100 // 50]
        )
        event_time = START_TIME + timedelta(hours=int(rng.integers(200)))
        delays = [
            timedelta(minutes=-5),
            timedelta(days=1),
            timedelta(days=1, microseconds=1),
            timedelta(days=400),
        ]
        measured_at = None if i % 61 == 0 else event_time
        rows.append(
            [
                i - 9,
                sample_id,
                i % 4 or None,
                measured_at,
                event_time + delays[i % 4],
                _maybe_corrupt_label(rng, i % 90),
                None,
            ]
        )
    return rows


def _generate_csv_lines(rng, layout, rows):
    def format_csv_line(fields, quote_all):
        needs_quotes = [quote_all or '"' in field or "," in field for field in fields]
        return ",".join(
            '"' + f.replace('"', '""') + '"' if quoted else f
            for f, quoted in zip(fields, needs_quotes)
        )

    lines = []
    for file_index in range(4):
        quote_all, line_ending = file_index == 1, "\r" * (file_index % 2)
        header = format_csv_line(list(layout.spelled), quote_all)
        file_lines = (
            []
            if file_index == 3
            else ["\N{BYTE ORDER MARK}" * (file_index < 2) + header]
        )
        for i, row in enumerate(rows[file_index::4]):
            fields = [
                "" if value is None else "NaN" if value != value else str(value)
                for value in row
            ]
            fields[0] = str([row[0], row[0] + 1, 12][i % 3])
            field_index = rng.integers(len(fields) - 1)
            random_value = rng.random()
            if random_value < 0.08 and file_index:
                fields[field_index] = str(rng.choice(_BAD_NUMBERS + _GOOD_NUMBERS))
            elif random_value < 0.1 and file_index:
                fields[field_index % 3] = str(
                    rng.choice(
                        [
                            "",
                            "5.0",
                            "S-1",
                            " +7 ",
                            str(2**63),
                            str(2**63 - 1),
                            str(2**31),
                        ]
                    )
                )
            text = format_csv_line(fields, quote_all)
            corrupt_lines = [
                "",
                header,
                text[:40],
                text + ",1",
                text + '"',
                '"' + text,
                text.replace(",", ', "1",', 1),
            ]
            file_lines.append(corrupt_lines[i // 25 % 7] if i % 25 == 24 else text)
        exported_at = START_TIME - timedelta(days=file_index % 3)
        lines += [
            [f"file {file_index}.csv", i, exported_at, text + line_ending]
            for i, text in enumerate(file_lines, 1)
        ]
    return [[i, *line] for i, line in enumerate(lines)]
