"""Mask strategies and the scalar-to-text rendering they start from.

All strategies are plain Spark column expressions, so they run inside
whole-stage code generation and can be combined with any projection.

Strategy names and their results (the closed set of five)::

    partial_last4      XXXX-XXXX-1234   two groups of the mask character, then the
                                        last four digits (left-padded if fewer)
    email_domain_only  ****@host        four stars plus everything from the first '@'
    last4_only         XXXXXX4567       digits only; all but the last four masked
    full_redact        [REDACTED]
    hash_stable        first 16 hex characters of the unsalted SHA-256

Any other strategy name yields ``[REDACTED]``.

The ``published`` profile reproduces the strings the original unit tests of the
masking behaviour expect for three strategies (see :func:`apply_strategy`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

REDACTED = "[REDACTED]"
STRATEGIES = ("partial_last4", "email_domain_only", "last4_only", "full_redact", "hash_stable")
DEFAULT_MASK_CHAR = "X"
DEFAULT_SEPARATOR = "-"
# Fixed prefix of the published variant of partial_last4.
PUBLISHED_CARD_PREFIX = "XXXX-XXXX-XXXX-"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def digits_only(value) -> Column:
    """Keep ASCII digits only."""
    return F.regexp_replace(_col(value), "[^0-9]", "")


def partial_last4(value, mask_char=DEFAULT_MASK_CHAR, separator=DEFAULT_SEPARATOR) -> Column:
    c, sep = _lit(mask_char), _lit(separator)
    d = digits_only(value)
    tail = F.when(F.length(d) >= 4, F.substring(d, -4, 4)).otherwise(F.lpad(d, 4, c))
    group = F.repeat(c, 4)
    return F.when(_col(value).isNull(), None).otherwise(F.concat(group, sep, group, sep, tail))


def email_domain_only(value) -> Column:
    v = _col(value)
    at = F.instr(v, "@")
    return (F.when(v.isNull(), None)
            .when(at > 0, F.concat(F.lit("****"), v.substr(at, F.length(v))))
            .otherwise(F.lit("****")))


def last4_only(value, mask_char=DEFAULT_MASK_CHAR) -> Column:
    d = digits_only(value)
    n = F.length(d)
    masked = F.concat(F.repeat(_lit(mask_char), n - 4), F.substring(d, -4, 4))
    return F.when(_col(value).isNull(), None).when(n <= 4, d).otherwise(masked)


def full_redact(value) -> Column:
    return F.when(_col(value).isNull(), None).otherwise(F.lit(REDACTED))


def hash_stable(value) -> Column:
    return F.substring(F.sha2(_col(value), 256), 1, 16)


def published_partial_last4(value) -> Column:
    d = digits_only(value)
    return (F.when(_col(value).isNull(), None)
            .when(F.length(d) < 4, d)
            .otherwise(F.concat(F.lit(PUBLISHED_CARD_PREFIX), F.substring(d, -4, 4))))


def published_email_domain_only(value) -> Column:
    v = _col(value)
    return F.when(F.instr(v, "@") > 0, email_domain_only(v)).when(v.isNotNull(), F.lit(REDACTED))


def published_last4_only(value) -> Column:
    d = digits_only(value)
    return F.when(_col(value).isNull(), None).otherwise(F.concat(F.lit("****"), F.substring(d, -4, 4)))


def apply_strategy(value, strategy, mask_char=DEFAULT_MASK_CHAR,
                   separator=DEFAULT_SEPARATOR, profile: str = "code") -> Column:
    """Mask a text value by a strategy name held in a column or literal.

    ``value`` must already be text (see :func:`php_text`).  Null stays null.
    """
    v, s = _col(value), _lit(strategy)
    if profile == "published":
        card, email, phone = published_partial_last4(v), published_email_domain_only(v), published_last4_only(v)
    else:
        card, email, phone = partial_last4(v, mask_char, separator), email_domain_only(v), last4_only(v, mask_char)
    return (F.when(v.isNull(), None)
            .when(s == "partial_last4", card)
            .when(s == "email_domain_only", email)
            .when(s == "last4_only", phone)
            .when(s == "hash_stable", hash_stable(v))
            .otherwise(F.lit(REDACTED)))


def php_double_text(value) -> Column:
    """Render a double as the loosely typed source renders it as text.

    Whole values lose their fraction (``10.0`` -> ``10``, ``-0.0`` -> ``-0``),
    other values use the shortest decimal that reads back to the same double.
    Values of magnitude 1e15 and above keep Spark's own rendering.
    """
    v = _col(value)
    as_text = v.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(as_text.cast(T.DecimalType(38, 18)).cast("string"), "0+$", ""), "\\.$", "")
    return (F.when(v.isNull(), None)
            .when(as_text == "-0.0", F.lit("-0"))
            .when(F.isnan(v) | (F.abs(v) >= F.lit(1e15)), as_text)
            .otherwise(plain))


def php_text(value, dtype: T.DataType) -> Column:
    """Text a scalar becomes before a mask strategy runs, by Spark type."""
    v = _col(value)
    if isinstance(dtype, T.StringType):
        return v
    if isinstance(dtype, T.BooleanType):
        return F.when(v, F.lit("1")).when(~v, F.lit(""))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return php_double_text(v.cast("double"))
    if isinstance(dtype, T.DecimalType):
        return php_double_text(v.cast("double"))
    return v.cast("string")
