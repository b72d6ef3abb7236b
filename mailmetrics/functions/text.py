"""Text normalisation used to group spelling variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(col: Column) -> Column:
    """Trim outer white space and lower-case; inner text is kept."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def normalize_name(col: Column) -> Column:
    """Trim, collapse inner white-space runs to one space and lower-case."""
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))
