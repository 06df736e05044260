"""Operators on the change feed: decoding, event filtering and validation.

The feed holds one row per delivered record: its ``seq``, ``event_name``,
delivery batch, arrival time, key attributes and ``new_image`` (a struct of
type-tagged attributes). A whole batch may be delivered twice; copies share
``seq`` and are identical, so "one row per distinct seq" is a deduplication on
``seq`` alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions import dates

UPSERT_EVENTS = ("INSERT", "MODIFY")
MISSING_FIELDS_ERROR = "Record missing required fields"

# Item column -> attribute of the image it comes from.
ITEM_ATTRIBUTES = {
    "id": "id",
    "start_time": "startTime",
    "end_time": "endTime",
    "call_type": "call_type",
    "model": "model",
    "messages": "messages",
    "response": "response",
    "usage": "usage",
    "metadata": "metadata",
    "model_parameters": "modelParameters",
}

# Attributes kept, still type-tagged, in the raw record of a reject.
REJECT_ATTRIBUTES = ["id", "startTime", "model", "call_type"]


def attribute_text(attribute: str, image: str = "new_image") -> Column:
    """The S value of an image attribute, ``''`` when absent or not S-tagged."""
    return F.coalesce(F.col(image)[attribute]["S"], F.lit(""))


def attribute_long(attribute: str, image: str = "new_image") -> Column:
    """The N value of an attribute as bigint; NULL when absent, S-tagged or not an integer."""
    return F.col(image)[attribute]["N"].try_cast("long")


def decode_items(df: DataFrame, keep: tuple[str, ...] = ("seq", "event_name")) -> DataFrame:
    """Flatten the type-tagged image into plain item columns.

    Every text column is the S value of its attribute (``''`` when the image is
    NULL, the attribute absent or its S NULL); ``ttl`` is the N value as bigint.
    Unknown attributes are dropped.
    """
    cols = [F.col(c) for c in keep]
    cols += [attribute_text(a).alias(c) for c, a in ITEM_ATTRIBUTES.items()]
    cols.append(attribute_long("ttl").alias("ttl"))
    return df.select(*cols)


def keep_upserts(df: DataFrame) -> DataFrame:
    """Keep ``INSERT`` and ``MODIFY`` records. Any other event (``REMOVE``) is skipped; it is not an error.

    One without an image stays: it lacks the required fields and becomes a reject.
    """
    return df.where(F.col("event_name").isin(*UPSERT_EVENTS))


def with_image(df: DataFrame) -> DataFrame:
    """Upsert records that have an image to extract fields from."""
    return keep_upserts(df).where(F.col("new_image").isNotNull())


def numbered(df: DataFrame) -> DataFrame:
    """Gives each record without a sequence number a negative one of its own, so that it never counts as a copy."""
    own = (-1 - F.monotonically_increasing_id()).cast(df.schema["seq"].dataType)
    return df.withColumn("seq", F.coalesce("seq", own))


def one_per_seq(df: DataFrame, *same_for_copies: str) -> DataFrame:
    """One row per distinct ``seq``: copies of a re-delivered record are identical.

    ``same_for_copies`` names further columns known to be equal across copies
    (for example the day partition); adding them to the key lets a preceding
    repartition on those columns serve the deduplication without a second
    shuffle.
    """
    return df.dropDuplicates(["seq", *same_for_copies])


def is_valid() -> Column:
    """A record is valid when its ``id`` and ``startTime`` values are non-empty."""
    return (attribute_text("id") != "") & (attribute_text("startTime") != "")


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, invalid)`` upsert records, by one flag and two complementary filters."""
    flagged = df.withColumn("_valid", is_valid())
    valid = flagged.where(F.col("_valid")).drop("_valid")
    invalid = flagged.where(~F.col("_valid")).drop("_valid")
    return valid, invalid


def with_partition_columns(df: DataFrame, start: Column, fallback_date: str) -> DataFrame:
    """Add ``year``, ``month``, ``day``: each record filed by its own start day.

    The first ten characters of the start time must spell a real yyyy-MM-dd
    date; otherwise the record goes to ``fallback_date``.
    """
    year, month, day = dates.partition_parts(start, fallback_date)
    return df.withColumn("year", year).withColumn("month", month).withColumn("day", day)


def reject_record_json() -> Column:
    """JSON text of the present key attributes, each with only its non-NULL tags."""
    entries = []
    for attribute in REJECT_ATTRIBUTES:
        value = F.col("new_image")[attribute]
        entries.append(F.when(value.isNotNull(), F.struct(F.lit(attribute).alias("k"), value.alias("v"))))
    present = F.filter(F.array(*entries), lambda e: e.isNotNull())
    as_map = F.map_from_entries(present)
    return F.to_json(as_map)


def to_rejects(invalid: DataFrame, fallback_date: str) -> DataFrame:
    """Reject rows ``(seq, error, raw_record, year, month, day)`` of invalid records."""
    out = invalid.select(
        "seq",
        F.lit(MISSING_FIELDS_ERROR).alias("error"),
        reject_record_json().alias("raw_record"),
        attribute_text("startTime").alias("_start"),
    )
    return with_partition_columns(out, F.col("_start"), fallback_date).drop("_start")
