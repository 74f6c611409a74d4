"""Guarded arithmetic for features and uncertainty.

Spark runs with ANSI semantics: a division by zero raises and ``ln`` of a
non-positive number is NULL.  These helpers make every guard explicit so a
bad batch yields NULL in its own row instead of failing the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from chromalog.schema import EPS


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(a, b) -> Column:
    """``a / b``, NULL where ``b`` is 0 or NULL."""
    return F.try_divide(col(a), col(b))


def safe_ln(x) -> Column:
    """Natural log, NULL for a non-positive or NULL argument."""
    x = col(x)
    return F.when(x > 0, F.ln(x))


def safe_sqrt(x) -> Column:
    """Square root, NULL for a negative or NULL argument."""
    x = col(x)
    return F.when(x >= 0, F.sqrt(x))


def ln_eps(x) -> Column:
    """``ln(x + eps)``, NULL where the argument is not positive."""
    return safe_ln(col(x) + F.lit(EPS))


def over_eps(a, b) -> Column:
    """``a / (b + eps)``."""
    return safe_div(a, col(b) + F.lit(EPS))


def rss(*terms) -> Column:
    """Root of the sum of squares of the terms."""
    squares = [col(t) * col(t) for t in terms]
    return F.sqrt(reduce(lambda x, y: x + y, squares))


def rel(u, x) -> Column:
    """Relative uncertainty ``u / (x + eps)``."""
    return over_eps(u, x)
