"""Canonical signing string and HMAC-SHA256, as column expressions.

The canonical string of a message is seven fields joined by dots::

    protocol_version.message_id.message_type.client_id.issued_at.nonce.payload_b64

``payload_b64`` is the unpadded base64url text of the canonical payload JSON:
keys sorted by byte value at every depth, list order kept, compact
separators, '/' written as '\\/', non-ASCII characters as lower-case \\uXXXX
escapes (surrogate pairs beyond the basic plane) and an empty object written
as ``[]``.

HMAC-SHA256 is built from ``sha2`` over binary concatenations (RFC 2104), so
signature checks run inside the JVM with no Python round trip.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from maskspark.functions.jsontext import write_json

_BLOCK = 64  # SHA-256 block size in bytes


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _xor_pad_hex(key_hex: Column, byte: int) -> Column:
    """Hex text of the 64-byte padded key with every byte xor-ed with ``byte``."""
    idx = F.sequence(F.lit(0), F.lit(_BLOCK - 1))
    return F.array_join(F.transform(idx, lambda i: F.lpad(
        F.hex(F.conv(F.substring(key_hex, i * 2 + 1, 2), 16, 10).cast("int").bitwiseXOR(F.lit(byte))), 2, "0")), "")


def hmac_sha256_hex(key, message) -> Column:
    """Lower-case hex HMAC-SHA256 of ``message`` keyed by ``key`` (both UTF-8 text)."""
    key_bin = F.encode(_col(key), "UTF-8")
    key_bin = F.when(F.octet_length(key_bin) > _BLOCK, F.unhex(F.sha2(key_bin, 256))).otherwise(key_bin)
    key_hex = F.rpad(F.hex(key_bin), _BLOCK * 2, "0")
    inner = F.sha2(F.concat(F.unhex(_xor_pad_hex(key_hex, 0x36)), F.encode(_col(message), "UTF-8")), 256)
    return F.lower(F.sha2(F.concat(F.unhex(_xor_pad_hex(key_hex, 0x5C)), F.unhex(inner)), 256))


def base64url(text) -> Column:
    """Unpadded base64url of the UTF-8 bytes of ``text``."""
    # Spark may wrap long base64 output in MIME lines; the signing form is one line.
    b64 = F.regexp_replace(F.base64(F.encode(_col(text), "UTF-8")), "[\\r\\n]", "")
    return F.regexp_replace(F.translate(b64, "+/", "-_"), "=+$", "")


def _sorted_entries(item: dict) -> list[tuple]:
    return sorted(item.items(), key=lambda entry: entry[0].encode("utf-8", "surrogatepass"))


def _scalar_text(value) -> str:
    if isinstance(value, str):
        return _quoted(value)
    if isinstance(value, float) and abs(value) < 1e15 and value == int(value):
        return "-0" if value == 0 and str(value).startswith("-") else str(int(value))
    return json.dumps(value)


def _quoted(s: str) -> str:
    # Only non-ASCII characters are escaped: DEL stays as it is.
    return '"' + "\x7f".join(json.dumps(part)[1:-1] for part in s.split("\x7f")).replace("/", "\\/") + '"'


def canonical_json_text(text: str | None) -> str | None:
    """Canonical payload JSON of a JSON text; None when it does not parse."""
    if text is None:
        return None
    try:
        return write_json(json.loads(text), _scalar_text, _quoted, _sorted_entries)
    except (ValueError, OverflowError, RecursionError):
        return None


@pandas_udf(T.StringType())
def canonical_payload_json(payload: pd.Series) -> pd.Series:
    """Vectorised :func:`canonical_json_text` over a column of JSON text."""
    return payload.map(canonical_json_text)


def canonical_string(protocol_version, message_id, message_type, client_id, issued_at, nonce,
                     payload_b64) -> Column:
    return F.concat_ws(".", _col(protocol_version), _col(message_id), _col(message_type),
                       _col(client_id), _col(issued_at).cast("string"), _col(nonce), _col(payload_b64))
