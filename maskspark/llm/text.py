"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower-cases A-Z and turns every ASCII byte that is neither a letter nor a
# digit into a space; bytes of non-ASCII characters stay parts of words.
_FOLD = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def words_of(raw: bytes) -> list[bytes]:
    """Words of UTF-8 text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return raw.translate(_FOLD).split()


def hex_sha256(value: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of text (as UTF-8) or bytes."""
    return F.sha2(value.cast("binary"), 256)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the frame has it, whatever the case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
