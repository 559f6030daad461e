"""Numeric helpers shared by the aggregations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(price) -> Column:
    """Mean of the non-null values: an exact decimal sum divided as a double.

    Summing the stored decimals first keeps the result independent of the
    order in which partial sums are combined; null when there is no value.
    """
    c = F.col(price) if isinstance(price, str) else price
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))
