"""Reading range labels such as ``15-30`` or ``90+`` into integer bounds.

A label is split at its first ``-``; the piece before it is the lower
bound and the piece after it (up to any further ``-``) the upper bound.  A
piece counts only when it is a whole number: optional outer white space, an
optional sign and digits, within the int range.  Everything is built from
JVM expressions, so the parse runs inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^\s*([+-]?[0-9]+)\s*$"

# Bounds given to a label piece that is absent or not a whole number: a label
# like "90+" covers minutes 90 up to (not including) 180.
DEFAULT_LOWER = 90
DEFAULT_UPPER = 180


def whole_number(piece: Column | str) -> Column:
    """The piece as an int, or null when it is not a whole number in range."""
    piece = F.col(piece) if isinstance(piece, str) else piece
    return F.regexp_extract(piece, WHOLE_NUMBER, 1).try_cast("int")


def label_piece(label: Column | str, index: int, sep: str = "-") -> Column:
    """Piece ``index`` (0-based) of ``label`` split at ``sep``; null if absent."""
    label = F.col(label) if isinstance(label, str) else label
    return F.get(F.split(label, re.escape(sep), -1), index)


def lower_bound(label: Column | str, default: int | None = DEFAULT_LOWER, sep: str = "-") -> Column:
    parsed = whole_number(label_piece(label, 0, sep))
    return parsed if default is None else F.coalesce(parsed, F.lit(default))


def upper_bound(label: Column | str, default: int | None = DEFAULT_UPPER, sep: str = "-") -> Column:
    parsed = whole_number(label_piece(label, 1, sep))
    return parsed if default is None else F.coalesce(parsed, F.lit(default))
