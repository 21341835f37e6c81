"""I-Match fingerprints with a randomised lexicon (Chowdhury et al., 2002; Kołcz et al., 2004), in Spark SQL.

The lexicon holds the terms within an inverse document frequency (IDF) band, which excludes both stop words and typos.
A text's first signature is the hash of its sorted, distinct lexicon terms. Changing one term changes that signature, so
the lexicon is also randomly partitioned into subsets, and the text's terms in each subset give an additional signature.
Subset sizes decrease geometrically, so a text of any length has subsets with few enough terms to survive an edit.

Most of a text can fall outside the band: a large group of near-duplicates makes all its terms common. Such a text also
gets signatures from its out-of-band terms. These use separate subsets, so in-band signatures stay comparable across all
texts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldfit.functions.numeric import column
from coldfit.llm.texts import sanitized_text
from coldfit.operators.columns import require_columns
from coldfit.operators.joins import lookup_join
from coldfit.sources.scratch import (
    ScratchTable,
    materialize_and_clean_up,
    write_scratch,
)

# Terms that occur in at most 1 in 10 distinct texts, and in at least 1 in 5,000.
IDF_BAND = (math.log(10), math.log(5_000))
# When rare terms exceed this fraction of a text's terms, they are treated as content rather than typos.
_RARE_SHARE_THRESHOLD = 0.9
# Subset name prefix for each kind of term.
_SUBSET_PREFIXES = {"band": "", "common": "c", "rare": "r"}
_TERM_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"
_WHOLE_LEXICON = "all"
_DIGEST_COLUMNS = ("n_chars", "sha256")


class Lexicon(NamedTuple):
    """A materialized table of ``term`` hashes, and the seed that determines each term's hash and hence its subset.

    Terms marked ``common`` are too frequent for the band and form the secondary lexicon. Unlisted terms are rare.
    """

    terms: ScratchTable
    seed: int


def fit_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND, seed: int = 0
) -> Lexicon:
    """Build a lexicon of the terms whose IDF is within ``idf_band`` (inclusive), plus the common terms below it.

    IDF is ln(texts / texts with the term), and terms are lower-cased runs of letters and digits. Duplicate texts count
    once; null and empty texts count as a single text with no terms.
    """
    if not 0 <= idf_band[0] <= idf_band[1]:
        raise ValueError(
            "The band runs from a lower to a higher inverse document frequency, neither negative."
        )

    def build_term_table() -> DataFrame:
        texts = docs.select("text", F.xxhash64(sanitized_text()).alias("text_key"))
        text_counts = write_scratch(
            texts.groupBy("text_key").agg(F.count("*").alias("n_rows"))
        )
        joined = lookup_join(
            texts,
            text_counts.table.filter(F.col("n_rows") > 1),
            "text_key",
            "left",
            size="n_rows",
        )
        # Weight duplicates by 1 / n_rows, so each text counts once without shuffling its copies together.
        weighted = joined.select(
            "text", (1 / F.coalesce("n_rows", F.lit(1))).alias("vote")
        )
        words = weighted.select(
            "vote", F.explode(_distinct_terms()).alias("word")
        ).filter(F.col("word") != "")
        doc_freqs = words.groupBy(_hash_term("word", seed).alias("term")).agg(
            F.rint(F.sum("vote")).alias("n_texts")
        )
        idf = F.log(F.lit(text_counts.n_rows) / F.col("n_texts"))
        return doc_freqs.filter(idf <= idf_band[1] + 1e-12).select(
            "term", (idf < idf_band[0] - 1e-12).alias("common")
        )

    return Lexicon(materialize_and_clean_up(build_term_table), seed)


def fingerprint_texts(
    docs: DataFrame,
    lexicon: Lexicon,
    keys: Sequence[str] = ("doc_id",),
    subsets_per_halving: int = 8,
) -> DataFrame:
    """Return the ``keys``, ``n_chars``, ``sha256`` and ``fingerprint`` of each full text.

    A fingerprint lists ``subset:signature`` for the whole lexicon and for each subset in which the text has terms. A
    subset's share of the lexicon halves every ``subsets_per_halving`` subsets. Signatures use the text's in-band terms,
    plus its common terms if they outnumber those, and its rare terms if they make up over 90% of its terms. A text with
    no terms uses its own hash as the signature, so it matches only exact duplicates.

    A null text is treated as empty, and a null key like any other key. Rows with the same keys and text are
    deduplicated. Other columns are ignored, and empty input gives an empty result.

    Only term hashes are shuffled, and there is no shuffle if the rows are already partitioned by some of the keys.
    """
    require_columns(docs, keys)
    aliases = [f"key_{index}" for index in range(len(keys))]
    text = sanitized_text()
    texts = docs.select(
        *(column(key).alias(name) for key, name in zip(keys, aliases)),
        F.xxhash64(text).alias("text_key"),
        F.length(text).cast("long").alias("n_chars"),
        F.sha2(text, 256).alias("sha256"),
        F.transform(
            F.array_remove(_distinct_terms(), ""),
            lambda word: _hash_term(word, lexicon.seed),
        ).alias("terms"),
    )
    classified = _terms_by_kind(texts, lexicon, [*aliases, "text_key"])
    result = _with_fingerprint(_select_signature_terms(classified), subsets_per_halving)
    return result.select(
        *(F.col(name).alias(key) for key, name in zip(keys, aliases)),
        *_DIGEST_COLUMNS,
        "fingerprint",
    )


def signatures(fingerprint: Column) -> Column:
    """Split a fingerprint into an array of signatures to use as join keys. The first covers the whole lexicon."""
    return F.split(fingerprint, ",")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of subsets in either fingerprint whose signatures match, from 0 to 1 (for duplicates)."""
    subsets = (
        signatures(F.regexp_replace(fingerprint, ":[^,]*", ""))
        for fingerprint in (left, right)
    )
    return F.size(F.array_intersect(signatures(left), signatures(right))) / F.size(
        F.array_union(*subsets)
    )


def _distinct_terms() -> Column:
    return F.array_distinct(F.split(F.lower(sanitized_text()), _TERM_SEPARATOR))


def _hash_term(word: Column | str, seed: int) -> Column:
    """Hash a term to a non-negative integer below 2 ** 63."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), word), 1)


def _terms_by_kind(
    texts: DataFrame, lexicon: Lexicon, keys: Sequence[str]
) -> DataFrame:
    """Return one row per ``keys`` with the text's digest and its ``terms`` split into ``band``, ``common`` and ``rare``.

    Aggregating rows into arrays makes a task buffer and sort them all, so only the rare terms are aggregated. Common
    terms are found by array intersection within the row, and the remaining terms are in the band.
    """
    # This list does not grow with the corpus: at most ten average texts' worth of terms can occur in 10% of all texts.
    common_terms = (
        lexicon.terms.table.filter("common").agg(F.collect_list("term")).scalar()
    )
    split_df = texts.withColumn("common", F.array_intersect(common_terms, "terms"))
    split_df = split_df.withColumn("others", F.array_except("terms", "common"))

    # Emit the text's payload and the terms to look up as two separate rows, so the exploded term rows stay narrow.
    payload = F.struct(*_DIGEST_COLUMNS, "common", "others")
    null = F.lit(None)
    stacked = split_df.select(
        *keys, F.stack(F.lit(2), payload, null, null, "others").alias("whole", "sought")
    )
    exploded = stacked.select(*keys, "whole", F.explode_outer("sought").alias("term"))
    unmatched = lookup_join(exploded, lexicon.terms, "term", "left").filter(
        F.col("common").isNull()
    )
    aggregated = unmatched.groupBy(*keys).agg(
        F.first("whole", ignorenulls=True).alias("whole"),
        F.collect_set("term").alias("rare"),
    )
    band = F.array_except("others", "rare").alias("band")
    return aggregated.select(*keys, "whole.*", "rare").select(
        *keys, *_DIGEST_COLUMNS, band, "common", "rare"
    )


def _select_signature_terms(texts: DataFrame) -> DataFrame:
    """Sort the term arrays used for a text's signatures, and replace the unused ones with empty arrays."""
    n_band, n_common, n_rare = (F.size(kind) for kind in _SUBSET_PREFIXES)
    conditions = {
        "band": F.lit(True),
        "common": n_common > n_band,
        "rare": n_rare > _RARE_SHARE_THRESHOLD * (n_band + n_common + n_rare),
    }
    return texts.withColumns(
        {
            kind: F.when(is_used, F.sort_array(kind, False)).otherwise(F.array())
            for kind, is_used in conditions.items()
        }
    )


def _with_fingerprint(texts: DataFrame, subsets_per_halving: int) -> DataFrame:
    for kind in _SUBSET_PREFIXES:
        texts = _with_signatures(texts, kind, subsets_per_halving)
    has_terms = F.greatest(*map(F.size, _SUBSET_PREFIXES)) > 0
    full_hash = F.when(has_terms, F.xxhash64(*_SUBSET_PREFIXES)).otherwise(
        F.col("text_key")
    )
    parts = [
        F.concat(F.lit(f"{_WHOLE_LEXICON}:"), F.hex(full_hash)),
        *(f"{kind}_signatures" for kind in _SUBSET_PREFIXES),
    ]
    return texts.withColumn("fingerprint", F.concat_ws(",", *parts))


def _with_signatures(
    texts: DataFrame, kind: str, subsets_per_halving: int
) -> DataFrame:
    """Add the subset signatures for one ``kind``. A subset is a hash range, so its terms are contiguous once sorted."""
    terms = F.col(kind)
    subsets = F.col("subsets")
    ends = F.col("ends")

    def get_subset_id(term_hash: Column) -> Column:
        return F.floor((63 - F.log2(term_hash + 1.0)) * subsets_per_halving)

    def get_run_end(subset: Column, index: Column) -> Column:
        return F.when(~subset.eqNullSafe(F.get(subsets, index + 1)), index + 1)

    def build_signature(end: Column, run_index: Column) -> Column:
        start = F.coalesce(F.get(ends, run_index - 1), F.lit(0))
        subset_name = F.concat(
            F.lit(_SUBSET_PREFIXES[kind]), F.get(subsets, start).cast("string")
        )
        return F.concat_ws(
            ":", subset_name, F.hex(F.xxhash64(F.slice(terms, start + 1, end - start)))
        )

    with_subsets = texts.withColumn("subsets", F.transform(terms, get_subset_id))
    with_run_ends = with_subsets.withColumn(
        "ends", F.array_compact(F.transform(subsets, get_run_end))
    )
    return with_run_ends.withColumn(
        f"{kind}_signatures", F.transform(ends, build_signature)
    )
