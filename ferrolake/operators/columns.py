"""Column helpers shared by the plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    Spark inlines projected expressions into later ones, and a lambda of a higher-order
    function re-evaluates an inlined expression for every element it visits.  Emitting
    the value through a generator (``explode`` of a one-element array) turns it into a
    plain column that later lambdas only read.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
