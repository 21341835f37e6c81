"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last preserve their
input columns, including any extra ones, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldfit.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from coldfit.llm.mixing import Mixture, mix_sources
from coldfit.llm.packing import pack_documents
from coldfit.llm.quality import fit_quality, filter_by_quality
from coldfit.llm.queries import read_corpus_table
from coldfit.llm.secret_scan import redact_secrets
from coldfit.llm.training import in_fold
from coldfit.session import apply_defaults
from coldfit.sources.scratch import materialize_and_clean_up

# Default to small Arrow batches, since text sent to Python lives outside the executor heap. Callers can override this.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no text or are rejected by the quality classifier.

    The classifier is trained on the ``labels`` table, with a third held out for evaluation. Without labels it rejects
    no text. Each row is scored on its full text only, so duplicates get the same result and ids may be null.
    """
    apply_defaults(spark, SMALL_BATCH_SETTINGS)
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~in_fold(3, 1))
    return filter_by_quality(docs, fit_quality(docs, train_labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by Jaccard similarity (threshold 0.8, 5-word shingles) and keep each cluster's smallest id.

    If several rows share that id, only one is kept. Documents with no words or a null id are singleton clusters.
    """
    apply_defaults(spark, SMALL_BATCH_SETTINGS)
    return drop_near_duplicates(docs, JaccardJoin(width=5, similarity=0.8))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No rows are dropped; null text stays null."""
    apply_defaults(spark, SMALL_BATCH_SETTINGS)
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to 150% of the input word count, cycling source weights 5, 2, 1 and using each row at most twice.

    Both copies of a document keep its id. Null is treated as a separate source, and sources with no words are excluded.
    """
    return mix_sources(docs, Mixture(weights=(5, 2, 1), budget=1.5, most_epochs=2))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence of at most 2,048 tokens.

    Every row is packed without truncation, including duplicates. Null text is encoded as just the end token.
    """
    apply_defaults(spark, SMALL_BATCH_SETTINGS)
    return pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each output in the shared directory until the next one is written."""
    docs = read_corpus_table(spark, sf_dir)
    materialized = None
    for _, stage in STAGES:
        previous = materialized
        materialized = materialize_and_clean_up(partial(stage, spark, docs, sf_dir))
        docs = materialized.table
        if previous:
            previous.discard()
    return docs
