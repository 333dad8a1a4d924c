"""Column expressions used by the jobs. All are built-in Spark functions, so they stay in generated code."""

from skymart.functions.arrays import epoch, element_or
from skymart.functions.keys import key_part, reverse_route, trip_type
from skymart.functions.text import blank, clean_text, delete_chars, text_or_empty
from skymart.functions.dates import (
    clock_text,
    day_first_date,
    day_first_minute,
    fail_if_null,
    iso_date,
    minute_text,
    second_text,
)
from skymart.functions.digests import row_digest
from skymart.functions.numbers import counter_value, decimal_number, plain_number
from skymart.functions.log_text import (
    array_text,
    parse_id,
    parse_list,
)

__all__ = [
    "epoch",
    "array_text",
    "blank",
    "clock_text",
    "clean_text",
    "counter_value",
    "day_first_date",
    "day_first_minute",
    "decimal_number",
    "delete_chars",
    "element_or",
    "fail_if_null",
    "iso_date",
    "key_part",
    "minute_text",
    "second_text",
    "parse_id",
    "parse_list",
    "plain_number",
    "reverse_route",
    "row_digest",
    "text_or_empty",
    "trip_type",
]
