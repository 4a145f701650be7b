"""Column expressions shared by the jobs."""

from sudsworks.functions.columns import (
    count_distinct_with_null,
    fail_unless,
    month_of,
    normalise_name,
    normalise_phone,
    parse_money,
    parse_pos_time,
    round_half_even,
    sum_or_zero,
    title_case,
)
from sudsworks.functions.items import (
    ITEM_LABELS,
    first_item_count,
    item_count_columns,
)

__all__ = [
    "ITEM_LABELS",
    "count_distinct_with_null",
    "fail_unless",
    "first_item_count",
    "item_count_columns",
    "month_of",
    "normalise_name",
    "normalise_phone",
    "parse_money",
    "parse_pos_time",
    "round_half_even",
    "sum_or_zero",
    "title_case",
]
