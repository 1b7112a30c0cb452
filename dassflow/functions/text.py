"""Normalise free-text answers.

Spark has no Unicode NFKC normalisation or full case folding, so these run
in an Arrow-batched pandas UDF. Callers apply it to distinct values only, so
the Python work scales with the vocabulary, not with the rows.
"""

from __future__ import annotations

import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's functions to Python workers by value, so workers need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalise_text(value: str | None) -> str | None:
    """NFKC form, outer white space removed, inner runs collapsed to one space, case-folded."""
    if value is None:
        return None
    folded = " ".join(unicodedata.normalize("NFKC", value).split())
    return folded.casefold()


@F.pandas_udf(StringType())
def normalised_key(values: pd.Series) -> pd.Series:
    return values.map(normalise_text, na_action="ignore")
