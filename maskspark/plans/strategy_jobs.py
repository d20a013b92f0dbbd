"""Single-strategy masking jobs over the profiles table.

Each job projects one personal-data column of ``profiles`` next to its masked
form.  They are narrow projections: one Parquet scan of two columns, a null
filter pushed into the scan, and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskspark.functions import masks
from maskspark.sources.tables import read_table


def _profiles(spark: SparkSession, base_dir: str, column: str) -> DataFrame:
    return (read_table(spark, base_dir, "profiles")
            .select("profile_id", column)
            .where(F.col(column).isNotNull()))


def mask_partial_last4(spark: SparkSession, base_dir: str, mask_char: str = "X",
                       separator: str = "-") -> DataFrame:
    """Card numbers as two masked groups and the last four digits."""
    df = _profiles(spark, base_dir, "card_number")
    return df.select("profile_id", "card_number",
                     masks.partial_last4("card_number", mask_char, separator).alias("masked"))


def mask_email_domain_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail addresses as four stars plus everything from the first '@'."""
    df = _profiles(spark, base_dir, "email")
    return df.select("profile_id", "email", masks.email_domain_only("email").alias("masked"))


def mask_last4_only(spark: SparkSession, base_dir: str, mask_char: str = "X") -> DataFrame:
    """Phone numbers reduced to their last four digits behind mask characters."""
    df = _profiles(spark, base_dir, "phone")
    return df.select("profile_id", "phone", masks.last4_only("phone", mask_char).alias("masked"))


def mask_full_redact(spark: SparkSession, base_dir: str, strategy: str = "full_redact") -> DataFrame:
    """Social security numbers replaced by the redaction marker.

    ``strategy`` may name any strategy; unknown names also redact.
    """
    df = _profiles(spark, base_dir, "ssn")
    return df.select("profile_id", "ssn", masks.apply_strategy("ssn", strategy).alias("masked"))


def mask_hash_stable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full names replaced by the first 16 hex characters of their SHA-256."""
    df = _profiles(spark, base_dir, "full_name")
    return df.select("profile_id", "full_name", masks.hash_stable("full_name").alias("masked"))


def php_string_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text that masking sees for the non-text scalar columns of profiles."""
    df = read_table(spark, base_dir, "profiles")
    schema = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        "profile_id",
        masks.php_text("birth_year", schema["birth_year"]).alias("birth_year_text"),
        masks.php_text("balance", schema["balance"]).alias("balance_text"),
        masks.php_text("is_vip", schema["is_vip"]).alias("is_vip_text"),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their
# names) stating what each strategy job returns with default parameters; the
# test suite compares the jobs with it.
MASK_PARTIAL_LAST4_SQL = """
SELECT profile_id, card_number,
       'XXXX-XXXX-' || CASE WHEN length(d) >= 4 THEN right(d, 4) ELSE lpad(d, 4, 'X') END AS masked
FROM (SELECT profile_id, card_number, regexp_replace(card_number, '[^0-9]', '', 'g') AS d
      FROM profiles WHERE card_number IS NOT NULL)
"""

MASK_EMAIL_DOMAIN_ONLY_SQL = """
SELECT profile_id, email,
       CASE WHEN strpos(email, '@') = 0 THEN '****' ELSE '****' || substr(email, strpos(email, '@')) END AS masked
FROM profiles WHERE email IS NOT NULL
"""

MASK_LAST4_ONLY_SQL = """
SELECT profile_id, phone,
       CASE WHEN length(d) <= 4 THEN d ELSE repeat('X', length(d) - 4) || right(d, 4) END AS masked
FROM (SELECT profile_id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS d
      FROM profiles WHERE phone IS NOT NULL)
"""

MASK_FULL_REDACT_SQL = """
SELECT profile_id, ssn, '[REDACTED]' AS masked FROM profiles WHERE ssn IS NOT NULL
"""

MASK_HASH_STABLE_SQL = """
SELECT profile_id, full_name, substr(sha256(full_name), 1, 16) AS masked
FROM profiles WHERE full_name IS NOT NULL
"""
