"""Tests for word splitting, batching, prefix sums and connected components."""

import random
import re
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coldfit.llm.batches import map_to_rows
from coldfit.llm.components import connected_components, union_components
from coldfit.llm.ordering import prefix_sums
from coldfit.llm.texts import batch_by_bytes, split_words
from tests.llm.corpora import components


@given(st.lists(st.text("aB é\n\t\xa0\x00🙂", max_size=12), max_size=8))
def test_split_words_splits_on_ascii_whitespace_and_text_boundaries(texts):
    vocabulary, codes, offsets = split_words(pa.array(["skipped", *texts])[1:])
    actual = [
        vocabulary.take(codes[start:end]).to_pylist()
        for start, end in pairwise(offsets)
    ]
    assert actual == [re.findall(rb"\S+", text.encode().lower()) for text in texts]


@given(st.lists(st.text(max_size=9), max_size=12))
def test_batch_by_bytes_keeps_every_text_intact(texts):
    assert [
        text
        for batch in batch_by_bytes(pa.array(texts, pa.string()), 10)
        for text in batch.to_pylist()
    ] == texts


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_union_components_matches_reference(edges):
    union_components(labels := np.arange(20), *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(labels)) == components(range(20), edges)


def test_connected_components_handles_long_path_hub_and_degenerate_edges(
    spark, either_path
):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(100, 200)),
        (-5, 300),
        (300, -5),
        (400, 400),
    ]
    actual = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "a long, b long")
    ).table.collect()
    expected = components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_prefix_sums_accumulate_across_range_partitions(spark, as_if_large):
    df = spark.range(0, 500, numPartitions=5).withColumn("weight", F.col("id") % 7)
    result_df, total = prefix_sums(df, [F.desc("id")], "before", "weight")
    expected = list(accumulate((i % 7 for i in reversed(range(500))), initial=0))
    assert [
        *(row.before for row in result_df.orderBy(F.desc("id")).collect()),
        total,
    ] == expected


def test_duplicate_rows_are_spread_across_range_partitions(spark, as_if_large):
    indexed_df, _ = prefix_sums(
        spark.range(0, 800, numPartitions=16).select(F.lit(1).alias("key")),
        ["key"],
        "place",
    )
    assert sorted(row.place for row in indexed_df.collect()) == list(range(800))
    assert len(indexed_df.inputFiles()) >= 6


def test_map_to_rows_emits_all_rows_across_batches_and_empty_partitions(spark):
    def generate_rows(batches):
        return (
            (key, number)
            for batch in batches
            for key in batch["id"].to_pylist()
            for number in range(1_300)
        )

    result_df = map_to_rows(
        spark.range(0, 2, 1, 4), generate_rows, "key long, number long"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (key, number) for key in range(2) for number in range(1_300)
    ]
