"""License detection as an exact set-containment join between text blocks and notice templates, in Spark SQL expressions.

A block matches a template if it contains a given fraction of the template's distinct words. Words are sorted by
ascending corpus frequency, so a matching pair must share a word in their prefixes (Xiao et al., 2008). The overlap is
computed only for pairs that pass this prefix filter, the length filter and the positional filter. The index size
depends only on the templates, not on the corpus, and no text is shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldfit.llm.license_notices import PHRASES, TEMPLATES
from coldfit.llm.texts import sanitized_text
from coldfit.operators.joins import lookup_join
from coldfit.sources.local import create_report_df

# Words are runs of digits, ASCII letters and non-ASCII characters. The separators are listed individually because Java
# matches such a character class with a lookup table, whereas every range or negation costs a call.
_SEPARATOR = (
    "["
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]"
)
_INDEX_SCHEMA = "stride int, token string, template_place int, template int, label string, wanted array<string>, needed int"


class _Template(NamedTuple):
    label: str
    tokens: list[str]
    needed: int
    stride: int

    @property
    def prefix(self) -> list[str]:
        """The rarest tokens. A matching block must contain at least one of them."""
        return self.tokens[: len(self.tokens) - self.needed + 1]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    containment: float = 0.9,
) -> DataFrame:
    """Scan the full text of each document for license phrases and notices, returning one row per input row.

    Returns ``doc_id``, ``n_words``, ``places`` (the starting ``word`` and ``label`` of each phrase, in order),
    ``labels`` (of phrases and matching templates; distinct and sorted) and ``score``: the highest containment among the
    matches, 1 for a phrase and 0 if nothing matches. A null or empty text has no words and no labels. Duplicate rows
    and rows with a null or non-unique id each get the result for their own text. Other columns are ignored, and empty
    input gives an empty result.
    """
    matches_by_row = matching_blocks(docs, templates, containment).groupBy("row_key")
    template_matches = matches_by_row.agg(
        F.collect_set("label").alias("matched"), F.max("containment").alias("best")
    )
    positions = _phrase_positions(F.col("words"), phrases).alias("places")
    doc_phrases = _tokenize(docs).select(
        "doc_id", "row_key", F.size("words").cast("long").alias("n_words"), positions
    )
    labels = F.array_union(
        F.col("places.label"), F.coalesce("matched", F.array().cast("array<string>"))
    )
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
    scanned = lookup_join(doc_phrases, template_matches, "row_key", "left")
    return scanned.select(
        "doc_id",
        "n_words",
        "places",
        F.sort_array(labels).alias("labels"),
        score.alias("score"),
    )


def matching_blocks(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    containment: float = 0.9,
) -> DataFrame:
    """Find text blocks containing at least the fraction ``containment`` of a (label, text) template's distinct words.

    Blocks are sliding windows two strides long. A template's stride is the smallest of 8, 16, 32, ... words that is at
    least the template's length, so a notice always fits entirely in some block, regardless of line breaks. Returns
    ``doc_id``, ``row_key`` (a hash of id and text), ``template`` (its index), ``label``, ``block_start`` (in words)
    and ``containment``. Duplicate rows are reported once.
    """
    vocabulary, ordered_templates = _order_tokens_by_frequency(
        docs, templates, containment
    )
    index_rows = [
        (
            template.stride,
            token,
            position,
            template_id,
            template.label,
            template.tokens,
            template.needed,
        )
        for template_id, template in enumerate(ordered_templates)
        for position, token in enumerate(template.prefix)
    ]
    prefix_index = F.broadcast(
        create_report_df(docs.sparkSession, _INDEX_SCHEMA, index_rows)
    )
    candidates = _block_prefixes(docs, vocabulary, ordered_templates).join(
        prefix_index, ["stride", "token"]
    )

    block_size = F.size("tokens")
    template_size = F.size("wanted")
    min_overlap = F.col("needed")
    length_filter = block_size >= min_overlap
    positional_filter = (
        F.least(
            block_size - F.col("block_place"), template_size - F.col("template_place")
        )
        >= min_overlap
    )
    overlap = F.size(F.array_intersect("wanted", "tokens"))
    matches = candidates.filter(
        length_filter & positional_filter & (overlap >= min_overlap)
    )
    containment_score = (overlap / template_size).alias("containment")
    return matches.select(
        "doc_id", "row_key", "template", "label", "block_start", containment_score
    ).distinct()


def _tokenize(docs: DataFrame) -> DataFrame:
    # Unicode lowercasing preserves word boundaries. The Kelvin sign is the only non-ASCII character it maps to plain ASCII.
    lowercased = F.lower(
        F.replace(
            sanitized_text(),
            F.lit("\N{KELVIN SIGN}"),
            F.lit("\N{REPLACEMENT CHARACTER}"),
        )
    )
    words = F.array_remove(F.split(lowercased, _SEPARATOR), "")
    return docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row_key"), words.alias("words")
    )


def _words(text: str) -> list[str]:
    if words := [word for word in re.split(_SEPARATOR, text.lower()) if word]:
        return words
    raise ValueError(f"A template or phrase needs at least one word: {text!r}")


def _order_tokens_by_frequency(
    docs: DataFrame, templates: Sequence[tuple[str, str]], containment: float
) -> tuple[list[str], list[_Template]]:
    """Return the vocabulary and the templates, with tokens sorted by ascending corpus frequency.

    The vocabulary is limited to template words, since no other word can contribute to an overlap.
    """
    if not templates or not 0 < containment <= 1:
        raise ValueError(
            "A scan needs templates, and a containment above 0 and at most 1."
        )
    tokenized_templates = [(label, _words(text)) for label, text in templates]
    template_words = sorted(
        {word for _, words in tokenized_templates for word in words}
    )
    vocabulary_df = F.broadcast(
        create_report_df(docs.sparkSession, "word string", zip(template_words))
    )
    occurrences = (
        _tokenize(docs)
        .select(F.explode_outer("words").alias("word"))
        .join(vocabulary_df, "word", "left_semi")
    )
    counts = dict(occurrences.groupBy("word").count().collect())
    vocabulary = sorted(template_words, key=lambda word: counts.get(word, 0))

    ordered_templates = []
    for label, words in tokenized_templates:
        tokens = [word for word in vocabulary if word in words]
        min_overlap = math.ceil(Fraction(str(containment)) * len(tokens))
        ordered_templates.append(
            _Template(
                label,
                tokens,
                min_overlap,
                stride=max(8, 2 ** (len(words) - 1).bit_length()),
            )
        )
    return vocabulary, ordered_templates


def _block_prefixes(
    docs: DataFrame, vocabulary: list[str], templates: list[_Template]
) -> DataFrame:
    """Return one row per block and prefix token, skipping texts that contain no template prefix token."""
    prefix_tokens = sorted(
        {token for template in templates for token in template.prefix}
    )
    words = F.col("words")

    def build_blocks(stride: int) -> Column:
        stride_templates = [
            template for template in templates if template.stride == stride
        ]
        # array_intersect preserves the order of its first argument.
        token_order = F.lit(
            [
                word
                for word in vocabulary
                if any(word in template.tokens for template in stride_templates)
            ]
        )
        return F.transform(
            F.sequence(F.lit(0), F.size(words) - 1, F.lit(stride)),
            lambda start: F.struct(
                F.lit(stride).alias("stride"),
                F.lit(min(template.needed for template in stride_templates)).alias(
                    "least_needed"
                ),
                start.cast("long").alias("block_start"),
                F.array_intersect(
                    token_order, F.slice(words, start + 1, 2 * stride)
                ).alias("tokens"),
            ),
        )

    strides = sorted({template.stride for template in templates})
    candidate_docs = _tokenize(docs).filter(
        F.arrays_overlap(words, F.lit(prefix_tokens))
    )
    blocks = candidate_docs.select(
        "doc_id", "row_key", F.inline(F.concat(*map(build_blocks, strides)))
    )
    prefix = F.slice(
        "tokens", 1, F.greatest(F.size("tokens") - F.col("least_needed") + 1, F.lit(0))
    )
    return blocks.select("*", F.posexplode(prefix).alias("block_place", "token"))


def _phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    empty = F.array().cast("array<struct<word:long, label:string>>")

    def find_phrase(phrase: list[str], label: str) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - 1)
        matches = F.filter(
            starts,
            lambda start: F.slice(words, start + 1, len(phrase)) == F.lit(phrase),
        )
        positions = F.transform(
            matches,
            lambda pos: F.struct(
                pos.cast("long").alias("word"), F.lit(label).alias("label")
            ),
        )
        return F.when(
            F.array_contains(words, max(phrase, key=len)), positions
        ).otherwise(empty)

    return F.sort_array(
        F.concat(
            empty,
            *(find_phrase(_words(phrase), label) for phrase, label in phrases.items()),
        )
    )
