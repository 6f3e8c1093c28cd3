"""Text splitting with the app's token rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_keep_empty(text: Column, sep: str) -> Column:
    """Split on a literal one-character separator, keeping every piece, empty ones too."""
    return F.split(text, _regex_literal(sep), -1)


def split_drop_trailing(text: Column, sep: str) -> Column:
    """Split the way ``String.split(sep)`` does on the JVM.

    Leading and inner empty pieces stay, trailing empty pieces are dropped, an
    empty text gives one empty piece and a text made only of separators gives
    no piece at all.
    """
    sep_re = _regex_literal(sep)
    stripped = F.regexp_replace(text, f"(?:{sep_re})+\\z", "")
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep_re, -1))
    )


def _regex_literal(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    return "\\" + sep if sep in r".$^{[(|)*+?\\" else sep
