"""Report counters: decimal text rounded to whole numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skymart.functions.text import blank

NUMBER = "decimal(38,10)"


def decimal_number(c: Column | str) -> Column:
    """The text read as a decimal number, NULL when it is not one."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c).try_cast(NUMBER)


def counter_value(c: Column | str, name: str = "counter") -> Column:
    """Counter text as a long: rounded half to even, blank (NULL, '' or white space) as 0.

    Text that is not a number raises an error, failing the job.
    """
    c = F.col(c) if isinstance(c, str) else c
    number = decimal_number(c)
    rounded = F.bround(number, 0).cast("long")
    message = F.concat(F.lit(f"invalid {name}: "), c)
    return (
        F.when(blank(c), F.lit(0).cast("long"))
        .when(number.isNull(), F.raise_error(message))
        .otherwise(rounded)
    )


def plain_number(value: Column) -> Column:
    """A double in the fewest digits that read back as it, without exponent: `6811`, `10000000`, `99.5`, `0.00001`."""
    text = value.cast("string")
    mantissa = F.ltrim(F.split_part(text, F.lit("E"), F.lit(1)), F.lit("-"))
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    shift = F.coalesce(F.split_part(text, F.lit("E"), F.lit(2)).try_cast("int"), F.lit(0))
    point = F.length(F.split_part(mantissa, F.lit("."), F.lit(1))) + shift
    padded = F.concat(F.repeat(F.lit("0"), 1 - point), digits, F.repeat(F.lit("0"), point - F.length(digits)))
    whole = F.substring(padded, F.lit(1), F.greatest(point, F.lit(1)))
    part = F.rtrim(F.substring(padded, F.greatest(point, F.lit(1)) + 1, F.length(padded)), F.lit("0"))
    sign = F.when(text.startswith("-"), "-").otherwise("")
    plain = F.concat(sign, whole, F.when(part != "", F.concat(F.lit("."), part)).otherwise(""))
    return F.when(text.rlike("[0-9]"), plain).otherwise(text)
