"""Surrogate keys built from several columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part of a surrogate key, so (1, NULL) and
# (NULL, 1) hash differently. Keys must match those of existing marts.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``.

    Integers are written in plain decimal; a NULL part is written as
    ``NULL_KEY_PART``.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_PART))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
