"""Typing of log export text: unsigned ids and list text such as `['a','b']`, `[1,2]` or `[]`.

A list is '[' then elements separated by ',' then ']'. String and time elements are single-quoted
(a comma inside quotes belongs to the element); numbers are decimal literals. The grammar is checked
with a regular expression and the conversion done by `from_json`, which reads single quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymart.functions.dates import second_text
from skymart.functions.numbers import plain_number

# Possessive repeats (`*+`) never go back, so a list may have any length.
_QUOTED = r"'(?:[^'\\]++|\\.)*+'"
_INTEGER = r"-?\d+"
_NUMBER = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
_TIME = r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'"


def _list_of(element: str) -> str:
    return rf"(?s)\A\[(?:{element}(?:,{element})*+)?+\]\z"


LIST_PATTERNS = {
    "string": _list_of(_QUOTED),
    "bigint": _list_of(_INTEGER),
    "double": _list_of(_NUMBER),
    "timestamp_ntz": _list_of(_TIME),
}

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowNumericLeadingZeros": "true",
    "allowUnquotedControlChars": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "mode": "PERMISSIVE",
}

MAX_UNSIGNED_64 = "18446744073709551615"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_list(c: Column | str, element_type: T.DataType) -> Column:
    """List text converted to a typed array by `from_json`, before the grammar check."""
    text = _col(c)
    if isinstance(element_type, T.StringType):
        # A backslash is text, except before a quote.
        text = F.regexp_replace(text, r"\\\\|\\(?!')", "$0$0")
    return F.from_json(text, T.ArrayType(element_type), _JSON_OPTIONS)


def list_ok(text: Column | str, parsed: Column | str, element_type: T.DataType) -> Column:
    """True when `text` is a well-formed list of `element_type` and `parsed` holds every element."""
    text, parsed = _col(text), _col(parsed)
    pattern = LIST_PATTERNS[element_type.simpleString()]
    return F.coalesce(text.rlike(pattern) & parsed.isNotNull() & ~has_null(parsed), F.lit(False))


def has_null(arr: Column) -> Column:
    """True when the array holds a NULL element (sorted ascending, NULLs come first).

    Built from plain array functions, so the expression stays in generated code.
    """
    return (F.size(arr) > 0) & F.try_element_at(F.sort_array(arr), F.lit(1)).isNull()


def parse_list(c: Column | str, element_type: T.DataType) -> tuple[Column, Column]:
    """(typed array, ok) for list text. `ok` is False for malformed text; the array is then NULL."""
    parsed = read_list(c, element_type)
    ok = list_ok(c, parsed, element_type)
    return F.when(ok, parsed), ok


def parse_id(c: Column | str) -> tuple[Column, Column]:
    """(decimal(20,0), ok) for an unsigned 64-bit id written as 1 to 20 digits."""
    c = _col(c)
    value = c.try_cast(T.DecimalType(20, 0))
    ok = F.coalesce(
        c.rlike(r"\A\d{1,20}\z") & (value <= F.lit(MAX_UNSIGNED_64).cast(T.DecimalType(20, 0))),
        F.lit(False),
    )
    return F.when(ok, value), ok


def escape_tsv(c: Column, quote: bool = False) -> Column:
    """Backslash, tab and LF (and, with `quote`, the single quote) written as \\\\, \\t, \\n, \\'."""
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("\t"), F.lit("\\t"))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    if quote:
        out = F.replace(out, F.lit("'"), F.lit("\\'"))
    return out


def unescape_tsv(c: Column) -> Column:
    """Inverse of `escape_tsv`, in one left-to-right reading.

    The text is split on escaped backslashes first, so that a `\\\\` followed by `t` is never read
    as a tab; each piece is then unescaped on its own and the pieces joined with a backslash.
    """
    pieces = F.split(c, r"\\\\", -1)

    def one(piece: Column) -> Column:
        out = F.replace(piece, F.lit("\\t"), F.lit("\t"))
        out = F.replace(out, F.lit("\\n"), F.lit("\n"))
        return F.replace(out, F.lit("\\'"), F.lit("'"))

    return F.when(c.isNotNull(), F.array_join(F.transform(pieces, one), "\\"))


def array_text(arr: Column, element_type: T.DataType, escape: bool = True) -> Column:
    """List text for a typed array: `['a','b']`, `[1,2]`, `['2024-10-01 10:00:00']`, `[]`."""
    if isinstance(element_type, T.StringType):
        body = F.transform(
            arr,
            lambda x: F.concat(F.lit("'"), escape_tsv(x, quote=True) if escape else x, F.lit("'")),
        )
    elif isinstance(element_type, T.TimestampNTZType):
        body = F.transform(
            arr, lambda x: F.concat(F.lit("'"), second_text(x), F.lit("'"))
        )
    elif isinstance(element_type, T.DoubleType):
        body = F.transform(arr, plain_number)
    else:
        body = F.transform(arr, lambda x: x.cast("string"))
    return F.concat(F.lit("["), F.array_join(body, ","), F.lit("]"))
