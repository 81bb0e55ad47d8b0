"""Null-check predicates."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(*col_names: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this allows predicate pushdown."""
    return reduce(operator.and_, map(F.isnotnull, col_names))
