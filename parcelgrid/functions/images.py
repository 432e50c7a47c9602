"""JSON row images of the change feed: parsing, masking and field access.

An image is a JSON object held as text. It is parsed into ``map<string, variant>``, so
every value keeps its JSON type (numbers stay numbers, nested objects stay objects),
changed with map functions inside the JVM, and written back with ``to_json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text that replaces personal data in logged images.
MASK = "***MASKED***"

#: Keys replaced by ``MASK`` in client images.
CLIENT_MASKED_KEYS = ("phone", "address")

#: Keys removed from employee images.
EMPLOYEE_REMOVED_KEYS = ("password_hash",)

IMAGE_TYPE = "map<string,variant>"

#: How rows are written as images.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def parse_image(text: Column) -> Column:
    return F.from_json(text, IMAGE_TYPE)


def mask_image(text: Column, table_name: Column) -> Column:
    """Mask one JSON image according to the table it belongs to.

    Clients: ``phone`` and ``address`` are set to the mask text, added if absent.
    Employees: ``password_hash`` is removed. Other tables and null images pass through.
    Masking an already masked image changes nothing.
    """
    image = parse_image(text)
    mask = F.parse_json(F.lit(f'"{MASK}"'))
    masked_client = F.map_concat(
        F.map_filter(image, lambda k, v: ~k.isin(*CLIENT_MASKED_KEYS)),
        F.create_map(*[x for key in CLIENT_MASKED_KEYS for x in (F.lit(key), mask)]),
    )
    cleaned_employee = F.map_filter(image, lambda k, v: ~k.isin(*EMPLOYEE_REMOVED_KEYS))
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(table_name == "clients", F.to_json(masked_client))
        .when(table_name == "employees", F.to_json(cleaned_employee))
        .otherwise(text)
    )


def image_field(text: Column, key: str) -> Column:
    """The variant value of one key of a JSON image (null when absent or JSON null)."""
    return F.element_at(parse_image(text), F.lit(key))


def image_text(text: Column, key: str) -> Column:
    """One key of a JSON image as text: strings unquoted, other values as JSON."""
    return F.get_json_object(text, f"$.{key}")


def image_has_key(text: Column, key: str) -> Column:
    return F.array_contains(F.map_keys(parse_image(text)), F.lit(key))


def image_decimal(text: Column, key: str, precision: int, scale: int) -> Column:
    """A numeric key of a JSON image, written as a number or as numeric text."""
    return image_text(text, key).try_cast(f"decimal({precision},{scale})")
