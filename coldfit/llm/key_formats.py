"""Check whether decoded bytes have the structure of a private key or a signed token. Public keys are not matched."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

_CONSTRUCTED, _DEEPEST_NESTING = 0x20, 16
# A key's outer SEQUENCE starts with a version of 0 or 1, or with the identifier of an encryption scheme.
_DER_OPENING = re.compile(
    rb"\x30(?:[\x00-\x7f]|\x81.|\x82..)(?:\x02\x01[\x00\x01]|\x30\x81?.\x06)", re.DOTALL
)
# The tags of the outer SEQUENCE's members in each key encoding: RFC 8017, OpenSSL's DSA, RFC 5915 and RFC 5958.
_DER_LAYOUTS = {
    "rsa_key": rb"\x02{9}\x30?",
    "dsa_key": rb"\x02{6}",
    "ec_key": rb"\x02\x04\xa0?\xa1?",
    "pkcs8_key": rb"\x02\x30\x04\xa0?\x81?",
    "encrypted_key": rb"\x30\x04",
}
# Password-based encryption OIDs fall under 1.2.840.113549.1.5 and 1.2.840.113549.1.12.
_PASSWORD_SCHEME = re.compile(
    rb"\x06.\x2a\x86\x48\x86\xf7\x0d\x01[\x05\x0c]", re.DOTALL
)
_OPENSSH_MAGIC = b"openssh-key-v1\x00"
# Valid signature lengths in bytes for each algorithm in RFC 7518 and RFC 8037.
_SIGNATURE_BYTES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{family}{bits}": range(128, 2049)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    **{"ES256": [64], "ES384": [96], "ES512": [132], "EdDSA": [64, 114]},
}


class KeyInfo(NamedTuple):
    """A key's encoding and its length in bytes."""

    kind: str
    n_bytes: int


class TruncatedKeyError(Exception):
    """Raised when the data starts like a key but is too short: at least ``needed`` bytes are required."""

    def __init__(self, needed: int) -> None:
        super().__init__(needed)
        self.needed = needed


def parse_private_key(data: bytes) -> KeyInfo | None:
    """Parse the private key at the start of ``data``, or return None if there is none.

    Raises :class:`TruncatedKeyError` if more bytes are needed to decide.
    """
    if data.startswith(_OPENSSH_MAGIC):
        return _parse_openssh_key(data)
    return _parse_der_key(data) if _DER_OPENING.match(data) else None


def token_kind(parts: Sequence[bytes]) -> str | None:
    """Return ``jwt`` or ``jwe`` if the decoded parts of a dot-separated token match its JSON header, else None."""
    try:
        header = json.loads(parts[0])
    except (ValueError, RecursionError):
        return None
    if not isinstance(header, dict) or not isinstance(header.get("alg"), str):
        return None
    if len(parts) == 3 and len(parts[2]) in _SIGNATURE_BYTES.get(header["alg"], ()):
        return "jwt"
    return (
        "jwe" if len(parts) == 5 and "enc" in header and len(parts[4]) >= 16 else None
    )


def _parse_der_key(data: bytes) -> KeyInfo | None:
    start, end = _der_content_bounds(data, 0)
    if end > len(data):
        raise TruncatedKeyError(end)
    tags = _parse_der_tags(data, start, end, _DEEPEST_NESTING)
    kind = next(
        (
            kind
            for kind, layout in _DER_LAYOUTS.items()
            if tags and re.fullmatch(layout, tags)
        ),
        None,
    )
    if kind == "encrypted_key" and not _PASSWORD_SCHEME.match(
        data, _der_content_bounds(data, start)[0]
    ):
        return None
    return KeyInfo(kind, end) if kind else None


def _der_content_bounds(data: bytes, offset: int) -> tuple[int, int]:
    """Return the start and end offsets of the content of the DER element at ``offset``."""
    length, start = data[offset + 1], offset + 2
    if length & 0x80:
        start += length & 0x7F
        length = int.from_bytes(data[offset + 2 : start], "big")
    return start, start + length


def _parse_der_tags(data: bytes, offset: int, end: int, depth: int) -> bytes | None:
    """Return the tags of the DER elements in a byte range, or None unless they fill it exactly at every nesting level."""
    tags = bytearray()
    while offset + 2 <= end:
        tag, (start, offset) = data[offset], _der_content_bounds(data, offset)
        if (
            offset > end
            or tag & _CONSTRUCTED
            and (not depth or _parse_der_tags(data, start, offset, depth - 1) is None)
        ):
            return None
        tags.append(tag)
    return bytes(tags) if offset == end else None


def _parse_openssh_key(data: bytes) -> KeyInfo | None:
    """Parse an OpenSSH key: cipher, KDF name, KDF options, key count (must be 1), public key and private section."""
    offset = len(_OPENSSH_MAGIC)

    def read_bytes(n_bytes: int) -> bytes:
        nonlocal offset
        offset += n_bytes
        if offset > len(data):
            raise TruncatedKeyError(offset)
        return data[offset - n_bytes : offset]

    def read_uint32() -> int:
        return int.from_bytes(read_bytes(4), "big")

    cipher, _, _ = (read_bytes(read_uint32()) for _ in range(3))
    if read_uint32() != 1:
        return None
    public, private = read_bytes(read_uint32()), read_bytes(read_uint32())
    # An unencrypted private section starts with two identical check integers.
    is_valid = (
        public
        and private
        and len(private) % 8 == 0
        and (cipher != b"none" or private[:4] == private[4:8])
    )
    return KeyInfo("openssh_key", offset) if is_valid else None
