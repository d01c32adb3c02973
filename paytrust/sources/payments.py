"""Parse and validate raw payment records into flat payment rows.

A raw payment is one JSON object per line or topic record.  Validation is
done on Spark's VARIANT type: ``try_parse_json`` parses each record once, and
``try_variant_get`` tells a missing key (SQL null) from a JSON ``null`` (a
variant null), which a struct schema cannot.  A record is valid when

* it is a JSON object and nothing else (white space around it is allowed; of a
  repeated key the last value counts, for which parsing turns on the session's
  ``spark.sql.variant.allowDuplicateKeys``);
* ``payment_id``, ``actor.id`` and ``transactions[0].target.id`` are 64-bit
  integers, written as JSON numbers or as strings of ASCII digits;
* ``created_time`` is a real time written ``yyyy-MM-ddTHH:mm:ssZ``;
* ``message`` and, in both parties, ``username``, ``picture`` and
  ``is_business`` are present, possibly null.

A valid payment is dropped (not rejected) when either party's
``is_business`` is true; null counts as false.  Later ``transactions``
elements are ignored, and the payer is always ``actor``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytrust.functions import columns as C

# Folder prefix of the history files a backfill reads.
HISTORY_PREFIX = "2016"

PAYMENT_COLUMNS = [
    "payment_id", "from_id", "from_username", "from_picture",
    "to_id", "to_username", "to_picture", "created_time", "message", "amount",
]


def _get(doc: str, path: str, type_name: str = "variant") -> Column:
    return F.try_variant_get(F.col(doc), path, type_name)


def _present(doc: str, path: str) -> Column:
    return _get(doc, path).isNotNull()


def _integer_id(doc: str, path: str) -> Column:
    """BIGINT of a JSON integer or of a string of ASCII digits, else null.

    The value is read as text: a JSON number gives its digits and a JSON
    string its contents.  Only a leading minus needs the value's type, since
    a negative JSON number is an integer but a string with a sign is not;
    that rare branch alone asks for the type.
    """
    text = _get(doc, path, "string")
    value = text.try_cast("bigint")
    return (
        F.when(text.rlike(r"^[0-9]+\z"), value)
        .when(text.rlike(r"^-[0-9]+\z") & (F.schema_of_variant(_get(doc, path)) != F.lit("STRING")), value)
    )


def _is_true(doc: str, path: str) -> Column:
    """The value is JSON ``true`` (not a string that casts to true)."""
    flag = F.coalesce(_get(doc, path, "boolean"), F.lit(False))
    return flag & (F.schema_of_variant(_get(doc, path)) == F.lit("BOOLEAN"))


def with_parsed_fields(df: DataFrame, text: Column) -> DataFrame:
    """Add the flat payment fields and the validity flags of ``text``.

    Added columns: the payment fields (message as sent), ``parse_ok`` (every
    rule but the business rule holds), ``parties_ok`` (the rules that only
    need the two ids and business flags hold) and ``business`` (a party is a
    business).
    """
    # The parser ignores what follows a complete value.  So the text is read
    # as the first element of an array whose second one is the text's own hash,
    # which the text cannot hold.
    own_hash = F.xxhash64(text).cast("string")
    enclosed = F.concat(F.lit("["), text, F.lit(',"'), own_hash, F.lit('"]'))
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parsed document comes out of a one-element generator: filters on
    # the fields below are then evaluated on the parsed value, and the
    # optimizer cannot push them under the parse, which would repeat the
    # parse once per field.
    # Spark takes a generator's rows to be as large as those it reads.  So the
    # document is a column before that, or what is parsed would seem far
    # smaller than it is and large tables would be broadcast in joins.
    docs = df.select("*", F.try_parse_json(enclosed).alias("_parsed"))
    docs = docs.select(*df.columns, F.explode(F.array("_parsed")).alias("_doc"))
    docs = docs.select(
        "*",
        F.coalesce(_get("_doc", "$[1]", "string") == own_hash, F.lit(False)).alias("_whole"),
        _get("_doc", "$[0].actor").alias("_actor"),
        _get("_doc", "$[0].transactions[0].target").alias("_target"),
    )
    fields = docs.select(
        *[c for c in df.columns],
        "_doc", "_whole", "_target",
        _integer_id("_doc", "$[0].payment_id").alias("payment_id"),
        _integer_id("_actor", "$.id").alias("from_id"),
        _get("_actor", "$.username", "string").alias("from_username"),
        _get("_actor", "$.picture", "string").alias("from_picture"),
        _integer_id("_target", "$.id").alias("to_id"),
        _get("_target", "$.username", "string").alias("to_username"),
        _get("_target", "$.picture", "string").alias("to_picture"),
        C.created_time(_get("_doc", "$[0].created_time", "string")).alias("created_time"),
        _get("_doc", "$[0].message", "string").alias("message"),
        (
            _present("_doc", "$[0].message")
            & _present("_actor", "$.username")
            & _present("_actor", "$.picture")
            & _present("_actor", "$.is_business")
            & _present("_target", "$.username")
            & _present("_target", "$.picture")
            & _present("_target", "$.is_business")
        ).alias("_keys_ok"),
        (_is_true("_actor", "$.is_business") | _is_true("_target", "$.is_business")).alias("business"),
        (_present("_actor", "$.is_business") & _present("_target", "$.is_business")).alias("_flags_ok"),
    )
    ids_ok = F.col("_whole") & F.col("from_id").isNotNull() & F.col("to_id").isNotNull()
    parse_ok = F.coalesce(
        ids_ok & F.col("payment_id").isNotNull() & F.col("created_time").isNotNull() & F.col("_keys_ok"),
        F.lit(False),
    )
    return fields.select(
        "*",
        parse_ok.alias("parse_ok"),
        F.coalesce(ids_ok & F.col("_flags_ok"), F.lit(False)).alias("parties_ok"),
        F.when(~parse_ok, _reject_reason()).alias("reject_reason"),
    ).drop("_keys_ok", "_flags_ok", "_doc", "_whole", "_target")


# Why a record is rejected, checked in this order.
REJECT_REASONS = ["not_json", "not_object", "no_payee", "bad_payment_id", "bad_user_id", "bad_time", "missing_key"]


def _reject_reason():
    """The first failed rule of a rejected record (evaluated only for those)."""
    return (
        F.when(~F.col("_whole"), F.lit("not_json"))
        .when(~F.schema_of_variant(_get("_doc", "$[0]")).startswith("OBJECT"), F.lit("not_object"))
        .when(F.col("_target").isNull(), F.lit("no_payee"))
        .when(F.col("payment_id").isNull(), F.lit("bad_payment_id"))
        .when(F.col("from_id").isNull() | F.col("to_id").isNull(), F.lit("bad_user_id"))
        .when(F.col("created_time").isNull(), F.lit("bad_time"))
        .otherwise(F.lit("missing_key"))
    )


def utf8_text(value: Column) -> Column:
    """The bytes of a topic record as text, or null when not valid UTF-8."""
    as_text = value.cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text)


# --- history lines -------------------------------------------------------

def history_lines(payment_log: DataFrame, prefix: str = HISTORY_PREFIX) -> DataFrame:
    """History lines of the files under folders starting with ``prefix``.

    The prefix test is a ``StringStartsWith`` filter that reaches the Parquet
    scan, so other folders' row groups can be skipped.
    """
    return payment_log.where(F.col("source_file").startswith(prefix))


def parse_history(lines: DataFrame, clean: bool = True) -> DataFrame:
    """Valid, non-business history lines as flat payments, repeats kept.

    ``clean`` deletes non-ASCII characters from the message and keeps its
    first 250 characters, as the history load stores it.
    """
    parsed = with_parsed_fields(lines, F.col("value"))
    message = C.clean_message(F.col("message")) if clean else F.col("message")
    return parsed.where(F.col("parse_ok") & ~F.col("business")).select(
        "source_file", "line_no",
        "payment_id", "from_id", "from_username", "from_picture",
        "to_id", "to_username", "to_picture", "created_time",
        message.alias("message"),
        C.fill_amount(F.col("payment_id")).alias("amount"),
    )


def rejected_lines(lines: DataFrame, with_reason: bool = False) -> DataFrame:
    """History lines that cannot be parsed into a payment (quarantine)."""
    parsed = with_parsed_fields(lines, F.col("value"))
    extra = ["reject_reason"] if with_reason else []
    return parsed.where(~F.col("parse_ok")).select("source_file", "line_no", "value", *extra)


# --- live topic records --------------------------------------------------

def parse_live(feed: DataFrame) -> DataFrame:
    """Valid, non-business topic records as flat payments, message as sent.

    Redeliveries stay; each row keeps its partition, offset and ingest time.
    """
    parsed = with_parsed_fields(feed, utf8_text(F.col("value")))
    return parsed.where(F.col("parse_ok") & ~F.col("business")).select(
        "feed_partition", "feed_offset", "ingest_time",
        "payment_id", "from_id", "from_username", "from_picture",
        "to_id", "to_username", "to_picture", "created_time", "message",
        C.fill_amount(F.col("payment_id")).alias("amount"),
    )


def parse_live_with_value(feed: DataFrame) -> DataFrame:
    """``parse_live`` plus the record's unchanged bytes, for forwarding."""
    return sorted_records(feed).where("dropped is null").drop("dropped")


def sorted_records(feed: DataFrame) -> DataFrame:
    """Every topic record as a flat payment with its unchanged bytes.

    ``dropped`` says why a record is no payment to verify: 'rejected' when it
    cannot be parsed into one, 'business' when a party is a business, else null.
    """
    parsed = with_parsed_fields(feed, utf8_text(F.col("value")))
    return parsed.select(
        "feed_partition", "feed_offset", "ingest_time",
        "payment_id", "from_id", "from_username", "from_picture",
        "to_id", "to_username", "to_picture", "created_time", "message",
        C.fill_amount(F.col("payment_id")).alias("amount"),
        "value",
        F.when(~F.col("parse_ok"), "rejected").when(F.col("business"), "business").alias("dropped"),
    )


def rejected_feed_records(feed: DataFrame) -> DataFrame:
    """Topic records that cannot be parsed into a payment (quarantine)."""
    parsed = with_parsed_fields(feed, utf8_text(F.col("value")))
    return parsed.where(~F.col("parse_ok")).select("feed_partition", "feed_offset", "value")


def parse_parties(feed: DataFrame) -> DataFrame:
    """Payer and payee ids of topic records, needing only ids and flags."""
    parsed = with_parsed_fields(feed, utf8_text(F.col("value")))
    return parsed.where(F.col("parties_ok") & ~F.col("business")).select(
        "feed_partition", "feed_offset", "from_id", "to_id"
    )
