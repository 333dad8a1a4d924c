"""Fingerprints of whole texts that stay alike when a text is edited in places.

A text is cut into pieces where its own content says so: wherever a hash of the last eight bytes is small
enough. An edit thus moves only the cuts near it. Each piece gives one letter, and the letters in a row are
the text's signature. The fingerprint holds two signatures, one for a piece size that suits the text's length
and one for pieces twice as long, because an edit may change which size suits. Two fingerprints are compared
by the edit distance of signatures with the same piece size.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.common import map_texts, whole_text

LETTERS = (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode()

#: Pieces are chosen so long that a text has about 32 to 64 of them. Texts that repeat themselves may have
#: more; everything from this many on is one last piece.
PIECES, MOST_PIECES = 64, 128

#: A piece is cut off at so many times the average length, as texts that repeat a phrase may have no cuts.
LONGEST = 4

#: Signatures with no such run of letters in common are not alike at all.
COMMON_LETTERS = 4

WINDOW = 8
_NO_TEXT = np.uint64(0xFFFF_FFFF_FFFF_FFFF)  # UTF-8 has no byte 0xFF, so no window mixes to zero
_CUT, _LETTER = np.uint64(0x9E37_79B9_7F4A_7C15), np.uint64(0xC2B2_AE3D_27D4_EB4F)


def fingerprint(text: bytes) -> str:
    """`size:signature:signature` of a text, where pieces have 2 to the power of `size` bytes on average."""
    size = max(0, (len(text) - 1) // PIECES).bit_length()
    if not text:
        return "0::"
    # The window that ends at each byte, read as one number.
    windows = np.ndarray(len(text), "<u8", b"\0" * (WINDOW - 1) + text, strides=(1,))
    mixed = (windows ^ _NO_TEXT) * _CUT
    letters = (mixed ^ (mixed >> np.uint64(29))) * _LETTER >> np.uint64(32)
    return f"{size}:{_signature(mixed, letters, size)}:{_signature(mixed, letters, size + 1)}"


def _signature(mixed: np.ndarray, letters: np.ndarray, size: int) -> str:
    """One letter for each piece; a piece ends where the first `size` bits of `mixed` are zero, or when it is long."""
    longest = LONGEST << size
    starts = np.flatnonzero(mixed <= np.uint64((1 << 64 - size) - 1)) + 1
    starts = np.concatenate([[0], starts[starts < len(mixed)]])
    parts = (np.diff(starts, append=len(mixed)) - 1) // longest + 1
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = (np.repeat(starts, parts) + within * longest)[:MOST_PIECES]
    signature = bytes(LETTERS[x % len(LETTERS)] for x in np.add.reduceat(letters, starts).tolist()).decode()
    return re.sub(r"(.)\1{3,}", r"\1\1\1", signature)  # many equal pieces say little about the text


def edit_distance(a: str, b: str) -> int:
    """The least number of letters to insert, delete or replace that turn `a` into `b`.

    The distances of one column are kept as two bit sets, of the rows where they rise and where they fall.
    """
    if not a:
        return len(b)
    full, last = (1 << len(a)) - 1, 1 << len(a) - 1
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    rise, fall, distance = full, 0, len(a)
    for letter in b:
        same = places.get(letter, 0)
        level = ((same & rise) + rise ^ rise) | same | fall
        up, down = fall | ~(level | rise) & full, rise & level
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 | 1, down << 1
        rise, fall = (down | ~(level | up)) & full, up & level & full
    return distance


def _signature_likeness(a: str, b: str) -> float:
    if a == b:
        return 1.0
    width = min(COMMON_LETTERS, len(a), len(b))
    runs = {a[i : i + width] for i in range(len(a) - width + 1)}
    if not width or not any(b[i : i + width] in runs for i in range(len(b) - width + 1)):
        return 0.0
    return 1 - edit_distance(a, b) / max(len(a), len(b))


def likeness(a: str | None, b: str | None) -> float | None:
    """How alike two fingerprints are, from 0 to 1. Equal ones give 1; null gives null."""
    if a is None or b is None:
        return None
    (size_a, *of_a), (size_b, *of_b) = a.split(":"), b.split(":")
    sizes_a = {int(size_a): of_a[0], int(size_a) + 1: of_a[1]}
    sizes_b = {int(size_b): of_b[0], int(size_b) + 1: of_b[1]}
    return max((_signature_likeness(sizes_a[k], sizes_b[k]) for k in sizes_a.keys() & sizes_b.keys()), default=0.0)


def likeness_of(a: str, b: str) -> Column:
    """A column with the likeness of the fingerprints in columns `a` and `b`."""

    @F.pandas_udf("double")
    def compared(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(left, right)], dtype="float64")

    return compared(a, b)


def with_fingerprint(docs: DataFrame, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """`docs` with the column `text_column` replaced by its fingerprint, which is called `name` and comes last.

    A null text counts as empty, and all empty texts have the same fingerprint. Equal texts have equal
    fingerprints, repeated rows all stay, and an empty table gives an empty result. `name` replaces a
    column of that name.
    """
    others = [c for c in docs.columns if c not in (text_column, name)]
    return map_texts(docs.select(*others, whole_text(text_column)), lambda text: (fingerprint(text),), f"`{name}` string")
