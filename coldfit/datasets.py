"""Table names, schemas and CSV layouts for the materials study."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coldfit.errors import ColumnError
from coldfit.sources.csv_ingest import CsvLayout
from coldfit.sources.csv_lines import read_lines
from coldfit.sources.tables import read_table, table_path

KEY = "sample_id"
LABEL = "critical_temp"
ELEMENT_COUNT = "number_of_elements"
ELEMENT_PREFIX = "el_"
NON_FEATURE_COLUMNS = (
    KEY,
    "material_id",
    "candidate_id",
    "submitted_at",
    "material",
    LABEL,
)

# Atomic properties and the statistics computed for each, in column order ("wtd": weighted by quantity).
ATOMIC_PROPERTIES = (
    "atomic_mass",
    "fie",
    "atomic_radius",
    "density",
    "electronaffinity",
    "fusionheat",
    "thermalconductivity",
    "valence",
)
STATISTICS = (
    "mean",
    "wtd_mean",
    "gmean",
    "wtd_gmean",
    "entropy",
    "wtd_entropy",
    "range",
    "wtd_range",
    "std",
    "wtd_std",
)

# The chemical elements from hydrogen to radon, one period per line.
ELEMENT_SYMBOLS = """
    H He
    Li Be B C N O F Ne
    Na Mg Al Si P S Cl Ar
    K Ca Sc Ti V Cr Mn Fe Co Ni Cu Zn Ga Ge As Se Br Kr
    Rb Sr Y Zr Nb Mo Tc Ru Rh Pd Ag Cd In Sn Sb Te I Xe
    Cs Ba La Ce Pr Nd Pm Sm Eu Gd Tb Dy Ho Er Tm Yb Lu Hf Ta W Re Os Ir Pt Au Hg Tl Pb Bi Po At Rn
""".split()

PROPERTY_FAMILIES = {
    name: [f"{statistic}_{name}" for statistic in STATISTICS]
    for name in ATOMIC_PROPERTIES
}
# Charts represent each property by its weighted geometric mean.
CHARTED_FEATURES = [f"wtd_gmean_{name}" for name in ATOMIC_PROPERTIES]


def _build_schema(*columns: tuple[str, str]) -> StructType:
    schema = StructType()
    for name, type_name in columns:
        schema.add(name, type_name)
    return schema


def _double_columns(names: Iterable[str]) -> list[tuple[str, str]]:
    return [(name, "double") for name in names]


_PROPERTY_COLUMNS = [
    (ELEMENT_COUNT, "integer"),
    *_double_columns(name for family in PROPERTY_FAMILIES.values() for name in family),
]
_ELEMENT_COLUMNS = _double_columns(
    ELEMENT_PREFIX + symbol.lower() for symbol in ELEMENT_SYMBOLS
)


@dataclass(frozen=True)
class Dataset:
    """A dataset of measured samples, defined by its typed table, raw CSV lines table and CSV layout."""

    name: str
    table: str
    lines_table: str
    layout: CsvLayout

    @property
    def features(self) -> list[str]:
        """The feature column names in the layout's schema."""
        return feature_names(self.layout.schema.names)


PROPERTIES = Dataset(
    "properties",
    "material_properties",
    "property_csv_lines",
    CsvLayout(
        _build_schema(
            (KEY, "long"),
            ("material_id", "long"),
            *_PROPERTY_COLUMNS,
            (LABEL, "double"),
        ),
        KEY,
    ),
)
COMPOSITIONS = Dataset(
    "compositions",
    "material_compositions",
    "composition_csv_lines",
    CsvLayout(
        _build_schema(
            (KEY, "long"), *_ELEMENT_COLUMNS, (LABEL, "double"), ("material", "string")
        ),
        KEY,
        header=(KEY, *ELEMENT_SYMBOLS, LABEL, "material"),
    ),
)
DATASETS = (PROPERTIES, COMPOSITIONS)

ELEMENTS_TABLE = "chemical_elements"

CANDIDATES_TABLE = "candidate_materials"
CANDIDATES_SCHEMA = _build_schema(
    ("candidate_id", "long"),
    ("submitted_at", "timestamp"),
    ("material", "string"),
    *_PROPERTY_COLUMNS,
)

READINGS_TABLE = "temp_readings"
READINGS_SCHEMA = _build_schema(
    ("reading_id", "long"),
    (KEY, "long"),
    ("lab_id", "long"),
    ("measured_at", "timestamp"),
    ("received_at", "timestamp"),
    (LABEL, "double"),
    ("remark", "string"),
)


class Samples(NamedTuple):
    """A DataFrame and its feature column names."""

    rows: DataFrame
    features: list[str]


def feature_names(columns: Sequence[str], ignore: Sequence[str] = ()) -> list[str]:
    """Return the column names in order, excluding IDs, timestamps, the formula, the label and those in ``ignore``."""
    if unknown_columns := [name for name in ignore if name not in columns]:
        raise ColumnError(f"Unknown columns: {', '.join(unknown_columns)}")
    return [
        name
        for name in columns
        if name not in NON_FEATURE_COLUMNS and name not in ignore
    ]


def read_samples(spark: SparkSession, data_dir: str, dataset: Dataset) -> Samples:
    """Read the typed table of a dataset."""
    df = read_table(spark, data_dir, dataset.table)
    return Samples(df, feature_names(df.columns))


def read_raw_lines(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read the raw CSV lines of a dataset."""
    return read_lines(spark, table_path(data_dir, dataset.lines_table))
