"""Key expressions: tracking numbers, tolerant integer parsing, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tracking_number(parcel_id: Column) -> Column:
    """``RR`` + the id left-padded with zeros to 10 digits + ``RU``.

    Ids longer than 10 digits are kept whole (``lpad`` alone would cut them), so
    distinct ids always give distinct numbers.
    """
    digits = parcel_id.cast("string")
    padded = F.when(F.length(digits) >= 10, digits).otherwise(F.lpad(digits, 10, "0"))
    return F.concat(F.lit("RR"), padded, F.lit("RU"))


def parse_int(text: Column) -> Column:
    """Read text as a plain base-10 integer after trimming spaces; anything else is null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def office_label(city: Column, address: Column) -> Column:
    """``city, address``: the readable name of an office and of its tenant segment."""
    return F.concat_ws(", ", city, address)


def tracking_number_from_time(ts: Column) -> Column:
    """``RR`` + the creation time as ``yyMMddHHmmss`` + ``RU``.

    Two parcels created in the same second get the same number, so this form is only
    for sources that create at most one parcel per second; the id form is unique.
    """
    return F.concat(F.lit("RR"), F.date_format(ts, "yyMMddHHmmss"), F.lit("RU"))
