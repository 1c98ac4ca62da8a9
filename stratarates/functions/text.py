"""Text cleaning for codes, labels and numbers in the raw exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break
    spaces included, which ``F.trim`` leaves in place)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def rtrim_space(c: Column | str) -> Column:
    """Remove trailing Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)\s+$", "")


def clean_code(c: Column | str, prefix: str = "XR-") -> Column:
    """Normalise a code cell: drop a leading ``prefix``, any ``[nota N]``
    footnote, then every character that is not a letter or a digit
    (zero-width spaces, marks such as ``*``, stray punctuation)."""
    x = F.regexp_replace(_col(c), "^" + prefix.replace("-", r"\-"), "")
    x = F.regexp_replace(x, r"(?i)\[\s*nota\s*\d*\s*\]", "")
    return F.regexp_replace(x, r"[^\p{L}\p{N}]", "")


def parse_grouped_number(c: Column | str, mark: str = ".") -> Column:
    """Integer written with ``mark`` as thousands separator (``1.230`` is
    1230).  Empty, ``..`` and other unparsable text give NULL."""
    return F.replace(_col(c), F.lit(mark), F.lit("")).try_cast("bigint")


def leading_int(c: Column | str) -> Column:
    """Integer at the start of a label (``37 años`` -> 37, ``0231 Name`` -> 231)."""
    return F.regexp_extract(_col(c), r"^\s*(\d+)", 1).try_cast("int")
