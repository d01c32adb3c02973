"""Scalar column expressions shared by the batch and streaming jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest message kept by the history load, counted after non-ASCII removal.
MESSAGE_MAX_CHARS = 250

# The placeholder amount is 5 + ((payment_id mod 71) * 37 mod 71): a fixed
# permutation of 0..70 shifted into the range 5..75.
AMOUNT_BASE = 5
AMOUNT_MODULUS = 71
AMOUNT_STEP = 37

# Labels shown on statements and the names of the two verdict topics.
STATUS_VERIFIED = "Verified"
STATUS_NOT_VERIFIED = "Not verified"
TOPIC_VERIFIED = "True"
TOPIC_NOT_VERIFIED = "False"

# Name shown for a user without a stored name.
DEFAULT_DISPLAY_NAME = "user"

# Created times must be written exactly like 2016-01-31T23:59:59Z.
CREATED_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
CREATED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def ascii_only(message: Column) -> Column:
    """Delete every character above U+007F (no transliteration)."""
    return F.regexp_replace(message, r"[^\x00-\x7F]", "")


def clean_message(message: Column, max_chars: int = MESSAGE_MAX_CHARS) -> Column:
    """ASCII-only message cut to ``max_chars`` characters; null stays null."""
    return F.substring(ascii_only(message), 1, max_chars)


def fill_amount(payment_id: Column) -> Column:
    """Repeatable placeholder amount in 5..75 derived from the payment id."""
    return (
        F.lit(AMOUNT_BASE)
        + F.pmod(F.pmod(payment_id, F.lit(AMOUNT_MODULUS)) * AMOUNT_STEP, F.lit(AMOUNT_MODULUS))
    ).cast("int")


def status_label(verified: Column) -> Column:
    """'Verified' for true, 'Not verified' for false or null."""
    return F.when(verified, F.lit(STATUS_VERIFIED)).otherwise(F.lit(STATUS_NOT_VERIFIED))


def verdict_topic(verified: Column) -> Column:
    """Topic name for a verdict, capitalised as 'True' or 'False'."""
    return F.when(verified, F.lit(TOPIC_VERIFIED)).otherwise(F.lit(TOPIC_NOT_VERIFIED))


def display_name(name: Column) -> Column:
    """Stored name, or the default name when there is none."""
    return F.coalesce(name, F.lit(DEFAULT_DISPLAY_NAME))


def parse_user_ref(ref: Column) -> Column:
    """User id typed in a URL segment, or null.

    ASCII spaces and tabs at both ends are ignored; what remains must be 1 to
    19 ASCII digits whose value fits a BIGINT.  Leading zeros are allowed.
    """
    trimmed = F.regexp_replace(ref, r"^[ \t]+|[ \t]+\z", "")
    return F.when(
        trimmed.rlike(r"^[0-9]{1,19}\z"), trimmed.try_cast("bigint")
    )


def created_time(text: Column) -> Column:
    """UTC timestamp of a text written yyyy-MM-ddTHH:mm:ssZ, or null."""
    return F.when(
        text.rlike(CREATED_TIME_PATTERN),
        F.try_to_timestamp(text, F.lit(CREATED_TIME_FORMAT)),
    )


def epoch_second(ts: Column) -> Column:
    """Start of the UTC second holding ``ts``, independent of the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(1_000_000)))


def epoch_minute(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``, independent of the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(60_000_000)) * 60)


def epoch_day(ts: Column) -> Column:
    """UTC calendar day of ``ts`` as a DATE, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC."""
    return F.unix_millis(ts)
