"""Secret scanning with structural confirmation.

Plain patterns report assignments, access key ids and long hexadecimal runs. Longer
base64 and hexadecimal runs, key files and signed tokens are decoded too, and reported
only when what they hold parses: nested DER lengths that add up and a known key
algorithm, the length-prefixed fields of an SSH key, or a token header that names its
algorithm with a signature of the right size.

A span is (kind, start, end) in code points, end exclusive. A null or empty text has
none. Equal texts have equal spans.
"""

import base64
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rafflecast.llm.storage import prepare

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "pem_key", "der_key", "ssh_key", "signed_token")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_PEM = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----((?:[^-]|-(?!----))*+)-----END \1-----")
#: How a key file looks inside JSON or source code: escaped characters, and strings joined line by line.
_ESCAPED = re.compile(r"\\+(?:u([0-9a-fA-F]{4})|([rnt])|(?=[/\s]))")
_JOINED = re.compile(r"""["'`]\s*[+.,]?\s*["'`]""")
_KEY_HEADER = re.compile(r"^[ \t]*([A-Za-z][A-Za-z0-9-]*):[ \t]*(.*?)[ \t\r]*$", re.MULTILINE)
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
_HEX_BYTES = re.compile(r"(?:[0-9a-fA-F]{2})+")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")

#: DER encodings of the object identifiers of key algorithms.
KEY_ALGORITHMS = {
    bytes.fromhex("2a864886f70d010101"): "RSA",
    bytes.fromhex("2a8648ce3d0201"): "elliptic curve",
    bytes.fromhex("2a8648ce380401"): "DSA",
    bytes.fromhex("2b6570"): "Ed25519",
    bytes.fromhex("2b656e"): "X25519",
}

#: Signature bytes by the algorithm that a token's header names; RSA ones vary by key size.
SIGNATURE_BYTES = {
    "HS256": {32}, "HS384": {48}, "HS512": {64},
    "ES256": {64}, "ES384": {96}, "ES512": {132}, "EdDSA": {64, 114},
    **dict.fromkeys(("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), {256, 384, 512}),
}

#: Starts of the object identifiers of password-based encryption: PKCS #5 and PKCS #12.
_ENCRYPTIONS = bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01")

_SEQUENCE, _INTEGER, _OCTETS, _OBJECT_ID = 0x30, 0x02, 0x04, 0x06


def _from_base64(text: str) -> bytes | None:
    text = text.translate({ord("-"): "+", ord("_"): "/"}).rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except ValueError:  # also raised for characters outside ASCII
        return None


def _der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of consecutive DER items, or None if their lengths don't add up."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at:at + more], "big"), at + more
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_der_private_key(data: bytes | None) -> bool:
    """Whether the bytes are a private key: PKCS #1, SEC 1, or PKCS #8, plain or encrypted."""
    if not data or data[0] != _SEQUENCE:
        return False
    outer = _der_items(data)
    if not outer or len(outer) != 1 or not (inner := _der_items(outer[0][1])):
        return False
    tags = [tag for tag, _ in inner]
    if tags == [_SEQUENCE, _OCTETS]:
        method = _der_items(inner[0][1])
        return bool(method and method[0][0] == _OBJECT_ID and method[0][1].startswith(_ENCRYPTIONS)
                    and inner[1][1])
    if tags[0] != _INTEGER:
        return False
    if len(tags) >= 9 and set(tags[:9]) == {_INTEGER}:
        return True
    if tags[:2] == [_INTEGER, _OCTETS] and inner[0][1] == b"\x01":
        return len(inner[1][1]) in (24, 28, 32, 48, 66)
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:
        algorithm = _der_items(inner[1][1])
        return bool(algorithm and algorithm[0][0] == _OBJECT_ID
                    and algorithm[0][1] in KEY_ALGORITHMS)
    return False


def is_ssh_private_key(data: bytes | None) -> bool:
    """Whether the bytes are an OpenSSH private key: its mark, then length-prefixed fields."""
    mark = b"openssh-key-v1\0"
    if not data or not data.startswith(mark):
        return False
    at = len(mark)
    for _ in range(3):  # cipher, key derivation, its options
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    keys = int.from_bytes(data[at:at + 4], "big")
    at += 4
    for _ in range(min(keys, 16) + 1):  # public keys, then the private part
        if at + 4 > len(data):
            return False
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return keys >= 1 and at == len(data)


def is_key_file_body(body: str) -> bool:
    """Whether the part between a key file's first and last line holds a private key.

    Its lines may be escaped or joined as in source code. Headers may name an encryption;
    the data is then unreadable, but has to fill whole blocks of the cipher.
    """
    body = _ESCAPED.sub(lambda m: chr(int(m[1], 16)) if m[1] else "\n" if m[2] else "", body)
    body = _JOINED.sub("", body)
    headers = dict(_KEY_HEADER.findall(body))
    data = _from_base64("".join(_KEY_HEADER.sub("", body).split()))
    if "ENCRYPTED" in headers.get("Proc-Type", ""):
        _, _, start = headers.get("DEK-Info", "").partition(",")
        block = len(start.strip()) // 2
        return bool(data) and block in (8, 16) and len(data) % block == 0
    return is_der_private_key(data) or is_ssh_private_key(data)


def is_signed_token(text: str) -> bool:
    """Whether header, claims and signature of a signed web token hold together."""
    header, claims, signature = map(_from_base64, text.split("."))
    try:
        head, body = json.loads(header or b""), json.loads(claims or b"")
    except (ValueError, RecursionError):
        return False
    if not isinstance(head, dict) or not isinstance(body, dict):
        return False
    sizes = SIGNATURE_BYTES.get(str(head.get("alg")), ())
    return len(signature or b"") in sizes


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of a text by start, then by kind in the order of ``KINDS``."""
    text = text or ""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    for m in _PEM.finditer(text):
        if is_key_file_body(m[2]):
            found.append(("pem_key", *m.span()))
    for m in _BASE64.finditer(text):
        data = bytes.fromhex(m[0]) if _HEX_BYTES.fullmatch(m[0]) else _from_base64(m[0])
        if is_der_private_key(data):
            found.append(("der_key", *m.span()))
        elif is_ssh_private_key(data):
            found.append(("ssh_key", *m.span()))
    found += [("signed_token", *m.span()) for m in _TOKEN.finditer(text)
              if is_signed_token(m[0])]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def secrets_column(docs: DataFrame, text: Column) -> Column:
    """Array of structs ``kind, start, end`` for a text column of ``docs``."""
    prepare(docs.sparkSession)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                               ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([[dict(zip(("kind", "start", "end"), span, strict=True))
                             for span in find_secrets(value.as_py())] for value in batch], kind)
    return scan(text)


def redact(text: str | None, mark: str) -> str | None:
    """The text with ``mark`` in place of every secret; overlapping ones become one mark."""
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def redacted_column(docs: DataFrame, text: Column, mark: str) -> Column:
    """A text column of ``docs`` without its secrets (null stays null)."""
    prepare(docs.sparkSession)

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([redact(value.as_py(), mark) for value in batch], pa.string())
    return clean(text)
