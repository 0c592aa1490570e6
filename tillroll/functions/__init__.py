"""Column expressions used across the library.

Everything here builds Spark ``Column`` expressions from built-in functions, so
it runs inside whole-stage code generation on the executors.
"""

from tillroll.functions.draws import hash_draw, uniform_int
from tillroll.functions.ids import customer_id, sequential_id
from tillroll.functions.numbers import (
    exact_pct_change,
    money,
    round_cents,
    seconds_floor_zero,
    to_decimal_number,
    to_double_number,
    to_whole_number,
)
from tillroll.functions.ratings import parse_rating, rating_to_json
from tillroll.functions.times import (
    month_label,
    month_start,
    parse_timestamp_text,
    strict_timestamp_text,
    timestamp_offset,
    timestamp_text,
)
from tillroll.functions.columns import upper_case_columns

__all__ = [
    "customer_id",
    "exact_pct_change",
    "hash_draw",
    "money",
    "month_label",
    "month_start",
    "parse_rating",
    "parse_timestamp_text",
    "rating_to_json",
    "round_cents",
    "seconds_floor_zero",
    "sequential_id",
    "strict_timestamp_text",
    "timestamp_offset",
    "timestamp_text",
    "to_decimal_number",
    "to_double_number",
    "to_whole_number",
    "uniform_int",
    "upper_case_columns",
]
