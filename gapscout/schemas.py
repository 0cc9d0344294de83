"""Column names and schema definitions shared across jobs."""

from collections.abc import Mapping

AREA_KEYS = ("postal_code", "state")

FieldType = str | Mapping[str, "FieldType"]
"""The type of a JSON field: one of ``PRIMITIVE_TYPES``, or a mapping of field names to types for a nested object."""

PRIMITIVE_TYPES = ("string", "double", "bigint")

# Maps the income bracket codes in the tax statistics to column name suffixes.
INCOME_BRACKETS = {
    1: "under_25k",
    2: "25k_to_50k",
    3: "50k_to_75k",
    4: "75k_to_100k",
    5: "100k_to_200k",
    6: "over_200k",
}

SHARE_COLUMNS = tuple(f"ratio_{bracket}" for bracket in INCOME_BRACKETS.values())
MARRIAGE_RATE_COLUMNS = tuple(
    f"marriage_ratio_{bracket}" for bracket in INCOME_BRACKETS.values()
)
RATIO_COLUMNS = SHARE_COLUMNS + MARRIAGE_RATE_COLUMNS
FEATURE_COLUMNS = (*RATIO_COLUMNS, "total_individuals")

# The listing and income fields used by the jobs. Other fields are never read.
LISTING_FIELDS = {
    "business_id": "string",
    "name": "string",
    "city": "string",
    "state": "string",
    "stars": "double",
    "review_count": "bigint",
    "categories": "string",
    "postal_code": "string",
}
INCOME_FIELDS = {
    "zipcode": "bigint",
    "state": "string",
    "agi_stub": "int",
    "n1": "double",
    "n2": "double",
    "mars2": "double",
}


def _to_ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


RAW_LISTINGS_SCHEMA = f"src_order bigint, {_to_ddl(LISTING_FIELDS)}"
CLEAN_LISTINGS_SCHEMA = _to_ddl(LISTING_FIELDS | {"categories": "array<string>"})
LISTING_UPDATES_SCHEMA = (
    "update_id bigint, changed_at timestamp, received_at timestamp, removed boolean, "
    + _to_ddl(LISTING_FIELDS)
)
RAW_INCOME_SCHEMA = _to_ddl(INCOME_FIELDS)
ARCHIVED_LINES_SCHEMA = "line_id bigint, file_name string, line_text string"
POSITION_SCHEMA = "latitude double, longitude double"
AREA_CENTRES_SCHEMA = (
    f"centre_id bigint, postal_code string, state string, {POSITION_SCHEMA}"
)
GROUP_CATALOG_SCHEMA = "group_id bigint, labels array<string>"
