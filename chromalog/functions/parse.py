"""Column expressions that turn raw capture-log text into typed values.

The capture log is text: numbers arrive as ``75``, ``75.0``, `` 7``, ``1e3``,
``inf``, ``nan``, ``ovf`` or empty.  Only plain decimal numbers count; anything
else, and any non-finite value, becomes NULL.  All of it stays inside
whole-stage codegen (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters stripped from both ends of every raw field.
WHITESPACE = " \t\n\r\f\x0b"
# Byte-order mark a label may carry at its start.
BOM = "\ufeff"
# A plain decimal number with an optional exponent: 75, 75.0, .5, -20, 1e3.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Label text that means "no label".
MISSING_LABELS = ["", "nan"]


def trimmed(c) -> Column:
    """Field text without surrounding white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_number(c) -> Column:
    """Decimal text to double; unparsable, empty, NULL and non-finite to NULL."""
    text = trimmed(c)
    value = text.try_cast("double")
    # NaN fails the comparison, so NaN and both infinities become NULL.
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def with_numbers(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with the named text columns as :func:`parse_number` reads them.

    An expression that names a column twice works it out twice, so each step is a column
    of its own: every text is trimmed, matched and converted once.
    """
    df = df.withColumns({c: trimmed(c) for c in columns})
    df = df.withColumns({c: F.when(F.col(c).rlike(NUMBER_PATTERN), F.col(c).try_cast("double")) for c in columns})
    return df.withColumns({c: F.when(F.abs(c) < F.lit(float("inf")), F.col(c)) for c in columns})


def integral(value: Column) -> Column:
    """Doubles to bigint, keeping only integral values (3.0 is 3)."""
    return F.when(value % 1 == 0, value.try_cast("bigint"))


def parse_integral(c) -> Column:
    """Decimal text to bigint, keeping only integral values (``3.0`` is 3)."""
    return integral(parse_number(c))


def clean_label(c) -> Column:
    """Label without surrounding white space or a leading byte-order mark."""
    no_bom = F.regexp_replace(trimmed(c), "^" + BOM + "+", "")
    return F.btrim(no_bom, F.lit(WHITESPACE))


def label_missing(label: Column) -> Column:
    """True where a cleaned label is NULL, empty or the text ``nan``."""
    return label.isNull() | label.isin(*MISSING_LABELS)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Positive epoch seconds to a timestamp, rounded to the microsecond."""
    micros = F.round(seconds * F.lit(1_000_000.0)).try_cast("bigint")
    return F.when(seconds > 0, F.timestamp_micros(micros))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# DuckDB renderings of the same rules, used by the SQL statements that state
# what a query returns independently of Spark.
def sql_trimmed(x: str) -> str:
    return f"trim({x}, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11))"


def sql_number(x: str) -> str:
    t = sql_trimmed(x)
    v = f"(CASE WHEN regexp_full_match({t}, '{NUMBER_PATTERN[1:-1]}') THEN TRY_CAST({t} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def sql_integral(x: str) -> str:
    v = sql_number(x)
    return f"(CASE WHEN {v} % 1 = 0 THEN TRY_CAST({v} AS BIGINT) END)"


def sql_label(x: str) -> str:
    return sql_trimmed(f"regexp_replace({sql_trimmed(x)}, '^' || chr(65279) || '+', '')")


def sql_epoch(x: str) -> str:
    return (f"(CASE WHEN {x} > 0 THEN make_timestamp(TRY_CAST(round({x} * 1000000.0) AS BIGINT)) END)")
