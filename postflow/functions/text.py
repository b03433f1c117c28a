"""Text rules of the post reports, as native column expressions.

Both rules split on the single space U+0020 only. Tabs, newlines, carriage returns and no-break
spaces are ordinary characters: they neither separate words nor get trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL text of the word-count rule over a text argument named ``t``: pieces after splitting on
# single spaces with trailing empty pieces dropped. Leading and inner spaces each start a piece.
WORD_COUNT_SQL = (
    "CASE WHEN t = '' THEN 1 "
    "WHEN TRIM(TRAILING ' ' FROM t) = '' THEN 0 "
    "ELSE length(TRIM(TRAILING ' ' FROM t)) "
    "- length(replace(TRIM(TRAILING ' ' FROM t), ' ', '')) + 1 END"
)


def word_count(text: Column | str) -> Column:
    """Number of words in ``text``: null for null, 1 for '', 0 for only spaces.

    Otherwise 1 + the number of U+0020 characters left after removing trailing U+0020, which
    equals the piece count of a split that drops trailing empty pieces. Counting spaces with
    ``replace`` avoids building an array per row.
    """
    t = F.col(text) if isinstance(text, str) else text
    trimmed = _rtrim_spaces(t)
    spaces = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit("")))
    return (
        F.when(t == "", F.lit(1))
        .when(trimmed == "", F.lit(0))
        .otherwise(spaces + 1)
        .cast("int")
    )


def _rtrim_spaces(t: Column) -> Column:
    """Remove trailing U+0020 characters only."""
    return F.rtrim(t, F.lit(" "))


def hashtag_tokens(text: Column | str) -> Column:
    """Array of the space-separated pieces of ``text`` that contain '#' anywhere.

    Pieces are kept exactly (case, punctuation, inner tabs or newlines), so 'C#', 'x#y', '#'
    and '##' are tokens and '#A\\n#b' is one token. Null text gives null.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(t, " ", -1), lambda piece: F.instr(piece, "#") > 0)
