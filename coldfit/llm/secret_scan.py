"""Secret scanning with structural validation.

Three kinds of secret are detected by regex alone: assignments, access key ids and long hex strings. Any other run of
base64 or hex is only a candidate. It is decoded, and reported only if it parses as a private key or a signed token, or
is text that itself contains a secret. This avoids false positives on images, certificates and random identifiers.
"""

from __future__ import annotations

import base64
import codecs
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from coldfit.llm.key_formats import TruncatedKeyError, parse_private_key, token_kind
from coldfit.llm.texts import sanitized_text

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
_HEX_STRING = r"[0-9a-f]{16,}"
_MIN_RUN_LENGTH = 20
_ENCODED_RUN = rf"[A-Za-z0-9+/][A-Za-z0-9+/_-]{{{_MIN_RUN_LENGTH - 1},}}"
# Three or five dot-separated segments, the first of which starts with an opening brace when decoded.
_DOTTED_TOKEN = r"(?<![\w-])(e[wy][\w-]{14,}\.[\w-]*\.[\w-]+)(\.[\w-]+\.[\w-]+)?"
# The base64 and hex prefixes of a DER sequence or an OpenSSH key.
_KEY_PREFIX = r"M[A-I]|b3Bl|30|6[Ff]70"
# An escape sequence for whitespace or an ASCII character, including in nested string literals.
_ESCAPE = r"\\(?<!\\\\)\\*([nrt/]|u00[0-7][0-9A-Fa-f])"
_ESCAPED = {"n": "\n", "r": "\r", "t": "\t", "/": "/"}
# Every secret contains one of these patterns, so a vectorized prefilter can skip all other texts.
_PREFILTER_PATTERN = f"{_ASSIGNMENT}|{_ACCESS_KEY}|{_HEX_STRING}|{_ENCODED_RUN}"
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
        }
    )
)


class Span(NamedTuple):
    """A secret's offsets in code points, end exclusive. For an assignment, ``value_start`` skips the variable name."""

    kind: str
    start: int
    end: int
    value_start: int


class _Encoding(NamedTuple):
    """A decoder, with regexes for the next ``line`` of digits, a bounded ``stretch`` of it, and a ``complete`` encoding."""

    line: re.Pattern[str]
    stretch: re.Pattern[str]
    complete: re.Pattern[str]
    bits_per_digit: int
    decode: Callable[[str], bytes]


def _from_base64(digits: str) -> bytes:
    return base64.b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "==", altchars="-_"
    )


def _from_hex(digits: str) -> bytes:
    return bytes.fromhex(digits[: len(digits) // 2 * 2])


_ENCODINGS = (
    _Encoding(
        re.compile(r"\s*(?:0x)?([0-9A-Fa-f]+)"),
        re.compile(r"\s*(?:0x)?([0-9A-Fa-f]{1,256})"),
        re.compile(r"(?:..)*"),
        4,
        _from_hex,
    ),
    _Encoding(
        re.compile(r"\s*([A-Za-z0-9+/_-]+)={0,2}"),
        re.compile(r"\s*([A-Za-z0-9+/_-]{1,256})={0,2}"),
        re.compile(r"(?:....)*(?:.[AQgw]|..[AEIMQUYcgkosw048])?"),
        6,
        _from_base64,
    ),
)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` column with every :class:`Span` in the full text, sorted by start offset and then by kind.

    On ties, the :data:`PATTERN_KINDS` come first, in that order. Spans of different kinds may overlap. A null or empty
    text has no spans. Rows are scanned independently, so ids and duplicates do not matter and there is no shuffle. All
    columns are preserved, except that an existing ``secrets`` column is overwritten. Empty input gives an empty result.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [secret_spans(text) if text else [] for text in _prefilter_texts(texts)],
            _SPANS_TYPE,
        )

    return docs.withColumn(
        "secrets",
        F.arrow_udf(scan_batch, from_arrow_type(_SPANS_TYPE))(sanitized_text()),
    )


def redact_secrets(docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace each value reported by :func:`find_secrets` with ``placeholder``, merging overlapping spans.

    All rows and columns are preserved. Texts without secrets, including nulls, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and _redact_text(text, placeholder)
                for text in _prefilter_texts(texts)
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text",
        F.coalesce(F.arrow_udf(redact_batch, "string")(sanitized_text()), "text"),
    )


def secret_spans(text: str) -> list[Span]:
    """Return the spans of all secrets in a text, sorted by start offset."""
    unescaped, map_offset = _unescape(text)
    decoded = (
        Span(kind, *map(map_offset, offsets))
        for kind, *offsets in [
            *_find_web_tokens(unescaped),
            *_find_encoded_secrets(unescaped),
        ]
    )
    return sorted([*_find_pattern_secrets(text), *decoded], key=lambda span: span.start)


def _unescape(text: str) -> tuple[str, Callable[[int], int]]:
    """Return the unescaped text and a function that maps its offsets back to the original text."""
    ends, shifts = [0], [0]

    def replace_escape(escape: re.Match[str]) -> str:
        shifts.append(shifts[-1] + len(escape[0]) - 1)
        ends.append(escape.end() - shifts[-1])
        return _ESCAPED.get(escape[1]) or chr(int(escape[1][1:], 16))

    return (
        re.sub(_ESCAPE, replace_escape, text),
        lambda offset: offset + shifts[bisect_right(ends, offset) - 1],
    )


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    return pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, None
    ).to_pylist()


def _redact_text(text: str, placeholder: str) -> str | None:
    unredacted_parts, pos = [], 0
    for start, end in sorted(
        (span.value_start, span.end) for span in secret_spans(text)
    ):
        if start >= pos:
            unredacted_parts.append(text[pos:start])
        pos = max(pos, end)
    return (
        placeholder.join([*unredacted_parts, text[pos:]]) if unredacted_parts else None
    )


def _find_pattern_secrets(text: str) -> Iterator[Span]:
    for match in re.finditer(_ASSIGNMENT, text, re.ASCII):
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH:
            yield Span("assign", *match.span(), match.start(1))
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX_STRING)):
        yield from (
            Span(kind, *match.span(), match.start())
            for match in re.finditer(pattern, text)
        )


def _find_web_tokens(text: str) -> Iterator[Span]:
    token_pattern = re.compile(_DOTTED_TOKEN, re.ASCII)
    pos = 0
    while match := token_pattern.search(text, pos):
        pos = match.start() + 1
        for token in dict.fromkeys([match[0], match[1]]):
            if kind := token_kind([_from_base64(part) for part in token.split(".")]):
                pos = match.start() + len(token)
                yield Span(kind, match.start(), pos, match.start())
                break


def _find_encoded_secrets(text: str) -> Iterator[Span]:
    run_pattern = re.compile(_ENCODED_RUN)
    key_prefix_pattern = re.compile(_KEY_PREFIX)
    pos = 0
    joined_until = [0] * len(_ENCODINGS)

    def try_decodings(start: int, end: int) -> Iterator[Span | None]:
        yield from (_find_key_span(text, start, encoding) for encoding in _ENCODINGS)
        for index, encoding in enumerate(_ENCODINGS):
            # Join a multiline block only once, not again from each line. Its last line may start the next block.
            lines = list(
                islice(
                    _decode_lines(text, start, encoding),
                    1 if start < joined_until[index] else None,
                )
            )
            if len(lines) > 1:
                joined_until[index] = lines[-2][1]
                yield _find_decoded_secret(start, lines)
            if lines:
                yield _find_decoded_secret(start, lines[:1])
        for key_prefix in key_prefix_pattern.finditer(text, start + 1, end):
            yield from (
                _find_key_span(text, key_prefix.start(), encoding)
                for encoding in _ENCODINGS
            )

    while match := run_pattern.search(text, pos):
        span = next(filter(None, try_decodings(*match.span())), None)
        pos = span.end if span else match.end()
        if span:
            yield span


def _find_key_span(text: str, start: int, encoding: _Encoding) -> Span | None:
    """Return the span of the private key at ``start``, if any, reading as many lines as its length fields require."""
    segments = []
    n_digits = 0
    pos = start
    required_bytes = 1
    while match := encoding.stretch.match(text, pos):
        segments.append(match[1])
        n_digits = n_digits + len(match[1])
        pos = match.end()
        if n_digits * encoding.bits_per_digit < 8 * required_bytes:
            continue
        try:
            key = parse_private_key(encoding.decode("".join(segments)))
        except TruncatedKeyError as error:
            required_bytes = error.needed
            continue
        if key is None:
            return None
        trailing_digits = (
            n_digits * encoding.bits_per_digit - 8 * key.n_bytes
        ) // encoding.bits_per_digit
        return Span(
            key.kind,
            start,
            match.end(1) - trailing_digits if trailing_digits else pos,
            start,
        )
    return None


def _decode_lines(
    text: str, start: int, encoding: _Encoding
) -> Iterator[tuple[str, int]]:
    """Yield the decoded text and end offset of each line in a line-wrapped run, stopping at invalid UTF-8."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    carry, prev_width, pos = "", 0, start
    while line := encoding.line.match(text, pos):
        digits = carry + line[1]
        is_padded = line[0].endswith("=")
        is_last = is_padded or len(line[1]) < prev_width
        is_plain_word = (
            not is_padded
            and len(line[1]) < _MIN_RUN_LENGTH
            and not encoding.complete.fullmatch(digits)
        )
        if pos > start and (
            is_plain_word or _find_key_span(text, line.start(1), encoding)
        ):
            return
        try:
            decoded = decoder.decode(
                encoding.decode(digits)[len(carry) * encoding.bits_per_digit // 8 :],
                is_last,
            )
        except UnicodeDecodeError:
            return
        yield decoded, line.end()
        if is_last:
            return
        carry = digits[len(digits) // 4 * 4 :]
        prev_width = len(line[1])
        pos = line.end()


def _find_decoded_secret(start: int, lines: list[tuple[str, int]]) -> Span | None:
    """Return a span if the joined decoded lines contain a secret. Bare hex strings are ignored as likely checksums."""
    parts, ends = zip(*lines)
    has_secret = any(span.kind != "hex" for span in secret_spans("".join(parts)))
    return Span("encoded", start, ends[-1], start) if has_secret else None
