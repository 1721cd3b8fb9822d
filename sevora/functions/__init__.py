"""Column expressions shared by the operators (all built-in, JVM-side)."""

from sevora.functions.codes import (
    CATEGORY_PREFIX,
    category_code,
    fold_of,
    is_valid_category,
    level_name,
    round_half_even,
)

__all__ = [
    "CATEGORY_PREFIX",
    "category_code",
    "fold_of",
    "is_valid_category",
    "level_name",
    "round_half_even",
]
