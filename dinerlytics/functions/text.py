"""Text helpers: decimal parsing, column-name cleaning, occasion recoding."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Occasion codes kept as they are; everything else (null, other codes and
# spelling variants such as 'birthday' or ' Anniversary') is 'Other'.
KEPT_OCCASIONS = ("Anniversary", "Birthday")


def parse_decimal(col: Column) -> Column:
    """Text to double; white space is ignored, non-numbers ('', 'NA') give null."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def clean_name(name: str) -> str:
    """Column-name form of a value: every non letter/digit becomes '_'."""
    return re.sub(r"[^A-Za-z0-9]", "_", name)


def recode_occasion(col: Column) -> Column:
    """'Anniversary' and 'Birthday' exactly as written, else 'Other'."""
    return F.when(col.isin(*KEPT_OCCASIONS), col).otherwise(F.lit("Other"))
