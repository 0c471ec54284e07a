"""Text column functions with the exact rules the area keys and names need.

Spark's ``regexp_replace`` replaces every match and ``rpad`` cuts longer
values; the cleaning rules here replace only the first match and pad without
ever cutting.  All functions keep NULL as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _java_literal(text: str) -> str:
    # \Q...\E quotes a literal inside a Java regular expression.
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def remove_first(c: ColumnOrName, *alternatives: str) -> Column:
    """Remove the leftmost occurrence of any of ``alternatives`` (case-sensitive)."""
    pattern = "(?s)^(.*?)(?:" + "|".join(_java_literal(a) for a in alternatives) + ")"
    return F.regexp_replace(_col(c), pattern, "$1")


def replace_whole(c: ColumnOrName, old: str, new: str) -> Column:
    """Replace a value only when it equals ``old`` exactly (idempotent)."""
    c = _col(c)
    return F.when(c == F.lit(old), F.lit(new)).otherwise(c)


def pad_right(c: ColumnOrName, width: int, fill: str = "0") -> Column:
    """Right-pad to ``width`` characters; longer values are kept whole."""
    c = _col(c)
    return F.when(F.length(c) < width, F.rpad(c, width, fill)).otherwise(c)


def cut_chars(c: ColumnOrName, first: int, last: int) -> Column:
    """Delete characters ``first`` to ``last`` (1-based, inclusive)."""
    c = _col(c)
    return F.concat(c.substr(F.lit(1), F.lit(first - 1)), c.substr(F.lit(last + 1), F.lit(1 << 30)))


def plus_words(c: ColumnOrName) -> Column:
    """Replace every blank by '+', the form routing services take for place names."""
    return F.replace(_col(c), F.lit(" "), F.lit("+"))


def trimmed(c: ColumnOrName) -> Column:
    """Remove surrounding blanks."""
    return F.trim(_col(c))


def area_id13(state: ColumnOrName, cousub: ColumnOrName) -> Column:
    """13-char area id: 2-char state followed by the subdivision padded to 11."""
    return F.concat(_col(state), pad_right(cousub, 11))
