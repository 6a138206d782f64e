"""Text expressions that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
NON_BLANKS = r"[^\x20\x09-\x0D]++"


def whole_text(text: Column | str) -> Column:
    """The text, with null as the empty string."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def one_spaced(text: Column | str) -> Column:
    """The text with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(whole_text(text), BLANKS, " ")


def word_count(text: Column | str) -> Column:
    """Number of words, that is of runs without ASCII white space.

    Each word shrinks to one letter first, so no array of words is built.
    """
    marks = F.regexp_replace(whole_text(text), NON_BLANKS, "x")
    return F.length(F.translate(marks, " \t\n\v\f\r", "")).cast("long")


def fresh_name(taken: list[str], name: str) -> str:
    """The name, with underscores in front until no column in ``taken`` has it."""
    lower = {t.lower() for t in taken}
    while name.lower() in lower:
        name = "_" + name
    return name
