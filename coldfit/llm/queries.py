"""Queries that apply the corpus operators to the tables in a data directory. Each takes a session and that directory."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldfit.llm.embedding_dedup import embedding_groups
from coldfit.llm.jaccard_join import JaccardJoin, similar_groups
from coldfit.llm.licenses import scan_licenses
from coldfit.llm.mixing import plan_mix
from coldfit.llm.packing import chunk_documents, assign_sequences
from coldfit.llm.quality import fit_quality
from coldfit.llm.secret_scan import PATTERN_KINDS, find_secrets
from coldfit.llm.sharding import assign_shards
from coldfit.llm.texts import sanitized_text
from coldfit.llm.toxicity import fit_toxicity
from coldfit.llm.training import TextModel, in_fold, with_score
from coldfit.sources.scratch import materialize, materialize_and_clean_up
from coldfit.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def equivalent_sql(name: str) -> str:
    """Load the brute-force DuckDB reference SQL for the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.85 on 4-word shingles."""
    return similar_groups(
        read_corpus_table(spark, data_dir), JaccardJoin(width=4, similarity=0.85)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and group at a cosine threshold of 0.95, and whether deduplication keeps it."""
    return embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with one of five folds held out from training."""
    return _train_and_classify(spark, data_dir, fit_toxicity, held_out=in_fold(5, 0))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with one of three folds held out from training."""
    return _train_and_classify(spark, data_dir, fit_quality, held_out=in_fold(3, 1))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the counts and a digest of pattern-matched secrets, and the spans of all secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir)
    chunks = chunk_documents(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return assign_sequences(chunks, docs.count())


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the positions of license phrases and the labels of matching phrases and notices."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in eight shards of equal row count, clustered by source, language and size."""
    content = sanitized_text().cast("binary")
    size = (F.length(content).cast("long") + 1).alias("size")
    checksum = F.crc32(content).alias("text_crc32")
    metadata = read_corpus_table(spark, data_dir).select(
        "doc_id", "source", "lang", size, checksum
    )
    sharded = materialize_and_clean_up(
        lambda: assign_shards(
            materialize(metadata), ["source", "lang", "size"], shards=8
        )
    ).table
    balance_by = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_by,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, with source weights cycling through 5, 2, 1."""
    plan = materialize_and_clean_up(
        lambda: plan_mix(read_corpus_table(spark, data_dir))
    ).table
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def _train_and_classify(
    spark: SparkSession,
    data_dir: str,
    fit: Callable[[DataFrame, DataFrame], TextModel],
    held_out: Column,
) -> DataFrame:
    docs = read_corpus_table(spark, data_dir)
    scored = with_score(
        docs, fit(docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
