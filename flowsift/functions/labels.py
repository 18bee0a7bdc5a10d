"""Column expressions for label text and class names."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsift.functions.cells import quoted, text
from flowsift.schema import ATTACK, BENIGN, BINARY, LABEL_FAMILIES

# Matches a mis-encoded dash: the replacement character, or its three UTF-8 bytes decoded as Latin-1.
MOJIBAKE_PATTERN = "[ï¿½�]+"
ASCII_WHITESPACE = " \t\n\x0b\f\r"


def trim_whitespace(value: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace, including tabs."""
    return F.btrim(value, F.lit(ASCII_WHITESPACE))


def lower_ascii(value: Column | str) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)


def _is_known_label(label_col: str) -> Column:
    """Check for an exact match with a known label. Nearly all labels match, so they skip the regexes."""
    return F.expr(f"{quoted(label_col)} IN ({', '.join(map(text, LABEL_FAMILIES))})")


def repair_label(label_col: str) -> Column:
    """Restore mis-encoded dashes in a label, then collapse and trim its whitespace."""
    repaired = F.trim(
        F.regexp_replace(
            F.regexp_replace(label_col, MOJIBAKE_PATTERN, "-"), r"\s+", " "
        )
    )
    return F.when(_is_known_label(label_col), F.col(label_col)).otherwise(repaired)


def is_corrupt(label_col: str) -> Column:
    return F.coalesce(
        ~_is_known_label(label_col) & F.col(label_col).rlike(MOJIBAKE_PATTERN),
        F.lit(False),
    )


def class_name(task: str) -> Column:
    """Return a flow's class: BENIGN or ATTACK for the binary task, otherwise its family. Null for an unknown family."""
    family = F.col("label_grouped")
    return (
        F.when(family == BENIGN, BENIGN).when(family.isNotNull(), ATTACK)
        if task == BINARY
        else family
    )
