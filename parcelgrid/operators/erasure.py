"""Erase the personal data of deleted clients wherever it is still stored.

Rows stay, so parcels still point at their client; only the personal values are replaced by the
mask text. Running it again on its own result changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelgrid.functions.images import MASK, image_text, parse_image
from parcelgrid.operators.integrity import parse_long

PERSONAL_COLUMNS = ("address", "first_name", "last_name", "middle_name", "phone")
#: What tells that a party of a request is a known client.
IDENTITY = ("last_name", "first_name", "phone")
IMAGES = ("old_data", "new_data")


def erased_clients(changes: DataFrame) -> DataFrame:
    """``client_id`` of every client whose last change is a delete."""
    rows = changes.filter(F.col("table_name") == "clients")
    last = F.max_by("operation", F.struct("change_time", "change_id"))
    by_client = rows.groupBy(_record(rows).alias("client_id")).agg(last.alias("operation"))
    return by_client.filter((F.col("operation") == "DELETE") & F.col("client_id").isNotNull()).select("client_id")


def _record(feed: DataFrame) -> Column:
    return parse_long(feed["record_id"])


def _of_erased(feed: DataFrame, erased: DataFrame) -> DataFrame:
    """Add ``erase``: the row is a change of an erased client."""
    marked = erased.select(F.col("client_id").alias("erased_id"))
    own = (F.col("table_name") == "clients") & (_record(feed) == F.col("erased_id"))
    return feed.join(marked, own, "left").withColumn("erase", F.col("erased_id").isNotNull()).drop("erased_id")


def known_identities(erased: DataFrame, clients: DataFrame, feeds: list[DataFrame]) -> DataFrame:
    """Every name and phone under which an erased client is stored, now or in a row image."""
    found = clients.join(erased, clients["id"] == erased["client_id"], "left_semi").select(*IDENTITY)
    for feed in feeds:
        own = _of_erased(feed, erased).filter("erase")
        for image in IMAGES:
            found = found.unionByName(own.select(*[image_text(F.col(image), c).alias(c) for c in IDENTITY]))
    return found.dropna().distinct()


def _replace(table: DataFrame, new: dict[str, Column]) -> DataFrame:
    """Put new values in place and name the columns that they change in ``masked_columns``."""
    changed = [F.when(~F.col(c).eqNullSafe(value), F.lit(c)) for c, value in sorted(new.items())]
    return table.select(
        *[new[c].alias(c) if c in new else F.col(c) for c in table.columns],
        F.array_compact(F.array(*changed)).alias("masked_columns"),
    )


def _masked(column: str, erase: Column) -> Column:
    return F.when(erase & F.col(column).isNotNull(), F.lit(MASK)).otherwise(F.col(column))


def erase_in_clients(clients: DataFrame, erased: DataFrame) -> DataFrame:
    marked = clients.join(erased, clients["id"] == erased["client_id"], "left")
    erase = F.col("client_id").isNotNull()
    return _replace(marked, {c: _masked(c, erase) for c in PERSONAL_COLUMNS}).drop("client_id")


def _without_person(image: str) -> Column:
    """A row image with its personal values masked; images without any stay as they are written."""
    mask = F.parse_json(F.lit(f'"{MASK}"'))
    clean = F.transform_values(
        parse_image(F.col(image)),
        lambda key, value: F.when(key.isin(*PERSONAL_COLUMNS) & ~F.is_variant_null(value), mask).otherwise(value),
    )
    clear = [F.coalesce(image_text(F.col(image), c) != MASK, F.lit(False)) for c in PERSONAL_COLUMNS]
    return F.when(F.greatest(*clear), F.to_json(clean)).otherwise(F.col(image))


def erase_in_feed(feed: DataFrame, erased: DataFrame) -> DataFrame:
    new = {c: F.when(F.col("erase"), _without_person(c)).otherwise(F.col(c)) for c in IMAGES}
    return _replace(_of_erased(feed, erased), new).drop("erase")


def erase_in_requests(requests: DataFrame, identities: DataFrame) -> DataFrame:
    """Mask each party of a registration request that is an erased client."""
    marked, new = requests, {}
    for party in ("sender", "recipient"):
        known = identities.select(*[F.col(c).alias(f"known_{party}_{c}") for c in IDENTITY])
        same = [F.col(f"{party}_{c}") == F.col(f"known_{party}_{c}") for c in IDENTITY]
        marked = marked.join(known, same, "left")
        erase = F.col(f"known_{party}_phone").isNotNull()
        own = [f"{party}_{c}" for c in PERSONAL_COLUMNS if f"{party}_{c}" in requests.columns]
        new |= {c: _masked(c, erase) for c in own}
    return _replace(marked, new).select(*requests.columns, "masked_columns")
