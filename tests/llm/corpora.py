"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "size score secrets place count row words tokens term digest task known leader stratum draw copies target weight "
    "shard slot label component_id first piece length offset ids _place _range _base _reader _curve _score _leads "
    "_slice _slices _pool _draw _copies _rows"
).split()
_SYLLABLES = "ka lo mi ne ru sa ti vo be du fe go".split()


def generate_words(n_words, seed):
    """Generate synthetic words of one to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_prose(n_words, seed):
    """Generate sentences of synthetic words."""
    words = generate_words(n_words, seed)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def make_edge_case_rows(first_id=10_000):
    """Build rows with null, empty, blank, non-ASCII and very long text; null, negative and shared ids; and duplicates."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "Ünï çödé 漢字 🙂 no\xa0break\x00",
        "y" * 70_000,
        generate_prose(40_000, "long"),
    ]
    duplicate_row = (first_id + 50, generate_prose(40, "repeated"))
    shared_id = first_id + 51
    return [
        *enumerate(texts, first_id),
        *[duplicate_row] * 3,
        (shared_id, generate_prose(30, "one")),
        (shared_id, generate_prose(35, "other")),
        (None, generate_prose(25, "nameless")),
        (None, None),
        (-7, generate_prose(20, "negative")),
        (2**62, generate_prose(20, "huge")),
    ]


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from (id, text) or (id, text, source) rows, with some nulls in the other columns."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": ["en", "de", None][i % 3],
            "source": source[0] if source else ["web", "web", "books", None][i % 4],
            "n_chars": None if text is None or i % 5 == 0 else len(text),
        }
        for i, (doc_id, text, *source) in enumerate(rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def collect_multiset(df):
    """Collect the rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def components(ids, edges):
    """Map each id to the smallest id in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in ids}
