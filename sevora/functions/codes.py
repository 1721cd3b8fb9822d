"""Parsing category codes, naming levels, rounding and fold hashing.

Category values arrive as text ``"<prefix> <number>"``.  A value is valid when,
after trimming surrounding white space, it starts with its lower-case prefix and
one space and the rest, trimmed, is a whole decimal number with an optional
leading minus.  Everything here is a built-in Spark expression, so parsing stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text prefix of each category column, as it appears in the raw tables.
CATEGORY_PREFIX = {
    "location": "location",
    "severity_type": "severity_type",
    "event_type": "event_type",
    "resource_type": "resource_type",
    "log_feature": "feature",
}

# White space as Unicode sees it (spaces, tabs, no-break spaces, ...).
_WS = r"[\s\p{Z}]"


def category_pattern(prefix: str) -> str:
    """Regular expression matching a valid value; group 1 is the signed number."""
    return rf"^{_WS}*{prefix} {_WS}*(-?[0-9]+){_WS}*$"


def is_valid_category(col: Column | str, prefix: str) -> Column:
    """True when the value parses as ``<prefix> <number>`` into a 32-bit code."""
    return category_code(col, prefix).isNotNull()


def category_code(col: Column | str, prefix: str) -> Column:
    """The parsed code as INT, or null when the value is null or malformed."""
    c = F.col(col) if isinstance(col, str) else col
    # without a match the extract is empty, which is no number either
    return F.regexp_extract(c, category_pattern(prefix), 1).try_cast("int")


def level_name(prefix: str, code: Column | str) -> Column:
    """Feature-style level name, e.g. ``event_type_11`` or ``location_7``."""
    c = F.col(code) if isinstance(code, str) else code
    return F.concat(F.lit(prefix + "_"), c.cast("string"))


def round_half_even(col: Column, digits: int = 2) -> Column:
    """Scale, round half to even, scale back (1/8 gives 0.12, 23/40 gives 0.57)."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def fold_of(id_col: Column | str, seed: int = 0, folds: int = 10) -> Column:
    """Fold in ``0..folds-1`` from the first 8 hex digits of md5('<seed>:<id>')."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(folds)).cast("int")
