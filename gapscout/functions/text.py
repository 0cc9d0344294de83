"""Normalization of postal codes, place names and category labels.

These run on every listing, so the expensive ones have a fast path for text that is already well formed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapscout.settings import SLUG_SEPARATORS

POSTAL_CODE_WIDTH = 5

# Placeholder postal codes: 00000 for state totals and unknown locations, 99999 for pooled small areas.
SENTINEL_CODES = ("00000", "99999")

# Unicode whitespace. Excludes four separator control characters that Python treats as whitespace but Unicode does not.
WHITESPACE_CHARS = "".join(
    chr(code_point)
    for code_point in range(0x3001)
    if chr(code_point).isspace() and not 0x1C <= code_point <= 0x1F
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.when(_consists_of(text, "[ -~]"), F.trim(text)).otherwise(
        F.btrim(text, F.lit(WHITESPACE_CHARS))
    )


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return strip(text) == ""


def pad_postal_code(code: Column | str) -> Column:
    """Restore missing leading zeros. Unlike a plain ``lpad``, this never truncates a longer code."""
    return F.lpad(code, F.greatest(F.length(code), F.lit(POSTAL_CODE_WIDTH)), "0")


def is_sentinel(code: Column) -> Column:
    """Check whether a padded postal code is a placeholder rather than a real location."""
    return code.isin(*SENTINEL_CODES)


def is_numeric(code: Column) -> Column:
    """Check whether the text consists only of ASCII digits."""
    return code.rlike(r"\A[0-9]+\z")


def normalize_state(state: Column | str) -> Column:
    """Strip and uppercase a state code."""
    return F.upper(strip(state))


def normalize_city(city: Column | str) -> Column:
    """Strip and uppercase a city name, then remove everything except letters, numbers and whitespace."""
    cleaned = F.regexp_replace(
        F.upper(strip(city)), rf"[^\p{{L}}\p{{N}}{WHITESPACE_PATTERN}]", ""
    )
    return F.when(_consists_of(city, "[A-Za-z ]"), F.upper(F.trim(city))).otherwise(
        cleaned
    )


def normalize_header(name: Column | str) -> Column:
    """Convert a column header to snake case, e.g. ``' AGI Stub'`` to ``agi_stub``."""
    return F.translate(F.lower(strip(name)), " ", "_")


def split_categories(categories: Column | str) -> Column:
    """Split on commas and strip each item, preserving order, duplicates and empty items."""
    return F.transform(F.split(F.coalesce(categories, F.lit("")), ","), strip)


def distinct_labels(categories: Column | str) -> Column:
    """Return the distinct non-empty items from ``split_categories``."""
    return F.array_distinct(F.array_remove(split_categories(categories), ""))


def has_label(categories: Column | str, labels: Iterable[str]) -> Column:
    """Check whether ``split_categories`` would return any of the labels, without splitting the string."""
    text = F.coalesce(categories, F.lit(""))
    delimited = F.concat(F.lit(", "), text, F.lit(","))
    has_match = F.lit(False)
    for label in labels:
        if "," not in label and label == label.strip(WHITESPACE_CHARS):
            pattern = rf"(?:\A|,){WHITESPACE_PATTERN}*+{re.escape(label)}{WHITESPACE_PATTERN}*+(?:,|\z)"
            has_match |= text.contains(label) & (
                delimited.contains(f", {label},") | text.rlike(pattern)
            )
    return has_match


def group_slug(labels: Column | str) -> Column:
    """Build a category group's slug, e.g. ``beauty_spas_bars`` from ``['Beauty & Spas', 'Bars']``."""
    slug = F.lower(F.concat_ws("_", labels))
    for separator in SLUG_SEPARATORS:
        slug = F.replace(slug, F.lit(separator), F.lit("_"))
    return slug


def _consists_of(text: Column | str, char_class: str) -> Column:
    return F.rlike(text, F.lit(rf"\A{char_class}*\z"))
