"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s and \S follow Unicode white space, so tabs and no-break
# spaces separate words too.
_LAST_WORD = r"(?U)(\S+)\s*$"


def last_token(c: Column | str) -> Column:
    """The last white-space-separated word, case kept; NULL when there is none."""
    x = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.regexp_extract(x, _LAST_WORD, 1), F.lit(""))
