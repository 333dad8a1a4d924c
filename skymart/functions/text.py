"""Text cleaning for report and log fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delete_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in `chars`; NULL stays NULL."""
    return F.translate(_col(c), chars, "")


def text_or_empty(c: Column | str) -> Column:
    """NULL becomes ''."""
    return F.coalesce(_col(c), F.lit(""))


def clean_text(c: Column | str) -> Column:
    """Report text as stored: CR and LF deleted, NULL as ''."""
    return text_or_empty(delete_chars(c, "\r\n"))


def blank(c: Column | str) -> Column:
    """True for NULL, '' or white space only."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*$")
