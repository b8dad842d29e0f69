"""Binding an intermediate value once inside a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``body`` with ``value`` bound to a lambda variable.

    A value used several times by ``body`` is computed once per row, and the
    expression tree stays linear: the optimizer never substitutes a lambda
    variable, even when it pushes a filter on the result below its projection.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
