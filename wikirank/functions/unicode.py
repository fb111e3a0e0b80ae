"""Unicode normalization, which Spark has no built-in expression for.

A vectorized (Arrow-batched) pandas UDF; callers apply it to distinct values only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFC", x))


def nfc(c: Column) -> Column:
    """Unicode canonical composition (NFC) of a string column."""
    return _nfc(c)
