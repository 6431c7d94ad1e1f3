"""Text column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_id(col: Column | str) -> Column:
    """Lower-case hex MD5 of the text's UTF-8 bytes: a surrogate key computed, not looked up.

    Differently spelled titles (case, blanks, Unicode normal form) get different ids.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.md5(c.cast("binary"))


def is_total_series(col: Column | str) -> Column:
    """True for series titles containing 'total' in any case (aggregate series).

    NULL titles give NULL, so a ``where(~is_total_series(...))`` drops them too.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c).contains("total")
