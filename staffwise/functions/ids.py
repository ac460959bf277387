"""Employee id normalisation.

Feeds carry ids as CSV text (``' 5012541900 '``, ``'5019999901\\t'``,
``'TBD'``, ``'emp_7781'``) or as JSON strings and numbers.  Every job keys
employees by a 64-bit integer, so ids are parsed once at the edge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of an id before it is parsed.
FEED_ID_PADDING = " \t"
MESSAGE_ID_PADDING = " "


def parse_id(text: Column | str, padding: str = FEED_ID_PADDING) -> Column:
    """A base-10 integer (leading zeros allowed) fitting a signed 64-bit long.

    Anything else (a plus sign, junk, line breaks, empty text, overflow) becomes NULL, so bad ids
    drop out of joins and filters instead of failing the job.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.btrim(col.cast("string"), F.lit(padding))
    return F.when(trimmed.rlike(r"^-?[0-9]+\z"), trimmed.try_cast("bigint"))
