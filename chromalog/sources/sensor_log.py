"""The text capture log: parse, clean, quarantine, persist and export.

The capture program appends one CSV row per reading, so the log is text with
every kind of damage an append-only serial log collects: header lines where
files were concatenated, unparsable numbers, labels with stray bytes, and
batches appended twice.  Rows identical in all twelve raw fields are one
reading.  De-duplication is a hash aggregate on the raw text: identical copies
collapse map-side before the shuffle, so a batch appended many times costs no
more shuffle than one appended once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chromalog.functions.parse import (MISSING_LABELS, clean_label, epoch_to_timestamp,
                                       integral, label_missing, parse_number, sql_epoch, sql_integral,
                                       sql_label, sql_number, sql_trimmed, trimmed, with_numbers)
from chromalog.schema import HEADER_CURRENT, HEADER_TARGET, RAW_FIELDS, READING_COLUMNS

#: How exported labels spell line breaks; the sign that starts a code comes first.
LINE_BREAKS = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D")]

RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RAW_FIELDS])

READINGS_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("repeat_id", T.LongType()),
    T.StructField("distance_mm", T.DoubleType()),
    T.StructField("target_id", T.StringType()),
    T.StructField("current_uA", T.DoubleType()),
    T.StructField("sample_index", T.LongType()),
    T.StructField("ambient", T.DoubleType()),
    T.StructField("R", T.DoubleType()),
    T.StructField("G", T.DoubleType()),
    T.StructField("B", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
])


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless 12-column capture log files as text, named by position.

    A quoted field may hold commas, line breaks and doubled quotes. So each file is read by one
    task; the capture program starts a new file for each capture. A missing value and an empty
    one are the same in such a file, and both are NULL here. The schema is explicit (all
    strings) so nothing is inferred; typing and rejection happen in :func:`parse_log`.
    """
    rows = (spark.read.schema(RAW_SCHEMA).option("header", "false").option("multiLine", "true")
            .option("escape", '"').option("lineSep", "\n").csv(path))
    return rows.select(*[F.nullif(F.col(f), F.lit("")).alias(f) for f in RAW_FIELDS])


def parse_log(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns plus ``reason``, the first rule a raw row fails (NULL if accepted).

    Rules, in order: ``header`` (a header line), ``missing_label`` (NULL, empty
    or ``nan`` label), ``missing_value`` (distance, current, ambient, R, G or B
    unparsable), ``non_physical`` (distance, current or recomputed total not
    above zero).  The stored total is ignored and recomputed as R + G + B.
    Columns named in ``keep`` pass through unchanged.
    """
    numbers = [f for f in RAW_FIELDS if f not in ("target_id", "total")]
    typed = {
        "event_time": epoch_to_timestamp(F.col("timestamp")),
        **{f: integral(F.col(f)) for f in ("session_id", "repeat_id")},
        "distance_mm": F.col("distance_mm"),
        "target_id": F.col("target_id"),
        "current_uA": F.col("current_uA"),
        "sample_index": integral(F.col("sample_index")),
        **{f: F.col(f) for f in ("ambient", "R", "G", "B")},
    }
    raw_cols = [F.col(f).alias(f"raw_{f}") for f in RAW_FIELDS]
    df = raw.select(*raw_cols, *keep, clean_label("target_id").alias("target_id"), *numbers)
    df = with_numbers(df, numbers).select(*[f"raw_{f}" for f in RAW_FIELDS], *keep, *[c.alias(n) for n, c in typed.items()])
    df = df.withColumn("total", F.col("R") + F.col("G") + F.col("B"))
    header = (F.col("target_id") == HEADER_TARGET) | (trimmed("raw_current_uA") == HEADER_CURRENT)
    missing = F.lit(False)
    for c in ["distance_mm", "current_uA", "ambient", "R", "G", "B"]:
        missing = missing | F.col(c).isNull()
    physical = (F.col("distance_mm") > 0) & (F.col("current_uA") > 0) & (F.col("total") > 0)
    reason = (F.when(F.coalesce(header, F.lit(False)), "header")
              .when(label_missing(F.col("target_id")), "missing_label")
              .when(missing, "missing_value")
              .when(~physical, "non_physical"))
    return df.withColumn("reason", reason)


def distinct_log(raw: DataFrame) -> DataFrame:
    """Raw rows with identical copies collapsed to one."""
    return raw.select(*RAW_FIELDS).dropDuplicates(RAW_FIELDS)


def accepted_condition() -> Column:
    """True for a raw row ingest accepts (the rules of :func:`parse_log`).

    Each field is parsed once here.  Catalyst pushes this filter below the
    de-duplicating aggregate, so a compact predicate keeps the pushed copy cheap.
    """
    label = clean_label("target_id")
    not_header = (label != HEADER_TARGET) & (trimmed("current_uA") != HEADER_CURRENT)
    total = parse_number("R") + parse_number("G") + parse_number("B")
    ok = (not_header & ~label.isin(*MISSING_LABELS)
          & (parse_number("distance_mm") > 0) & (parse_number("current_uA") > 0)
          & parse_number("ambient").isNotNull() & (total > 0))
    return F.coalesce(ok, F.lit(False))


def clean_readings(raw: DataFrame) -> DataFrame:
    """Accepted readings, one per distinct raw row, typed as the readings table."""
    accepted = distinct_log(raw).filter(accepted_condition())
    return parse_log(accepted).select(*READING_COLUMNS)


def raw_line(prefix: str = "") -> Column:
    """The raw fields joined by commas, NULL fields as empty text."""
    return F.concat_ws(",", *[F.coalesce(F.col(prefix + f), F.lit("")) for f in RAW_FIELDS])


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that fail a rule, with the first failed rule and their copy count."""
    counted = (raw.select(*RAW_FIELDS).groupBy(*RAW_FIELDS)
               .agg(F.count(F.lit(1)).alias("copies")))
    parsed = parse_log(counted, keep=("copies",))
    return (parsed.filter(F.col("reason").isNotNull())
            .select(raw_line("raw_").alias("raw_line"), "reason", "copies"))


def export_readings_csv(readings: DataFrame, path: str, mode: str = "append") -> None:
    """Write readings as a headerless 12-column text log, partitioned by session.

    Each file holds complete log rows in the capture program's column order
    (epoch seconds first) so :func:`read_log_csv` reads it like a capture log;
    the folder ``session=<id>`` only routes files.  NULLs are empty fields and
    numbers are written with enough digits to read back to the same double.
    Line breaks in labels become ``%0A`` and ``%0D`` (and ``%`` becomes ``%25``),
    so a row never spans lines and large files can be split.
    ``append`` adds new files and leaves earlier ones alone.
    """
    seconds = F.unix_micros("event_time") / F.lit(1_000_000.0)
    text = {
        "timestamp": _num(seconds),
        "session_id": F.col("session_id").cast("string"),
        "repeat_id": F.col("repeat_id").cast("string"),
        "distance_mm": _num(F.col("distance_mm")),
        "target_id": _swap(F.col("target_id"), LINE_BREAKS),
        "current_uA": _num(F.col("current_uA")),
        "sample_index": F.col("sample_index").cast("string"),
    }
    for c in ["ambient", "R", "G", "B", "total"]:
        text[c] = _num(F.col(c))
    out = readings.select(*[text[f].alias(f) for f in RAW_FIELDS],
                          F.col("session_id").alias("session"))
    # A session is written by one task, or a few if it is large: otherwise every task
    # writes a file for every session. The writer trims white space (and control
    # characters) by default; keep every value exactly as stored.
    (out.hint("rebalance", F.col("session")).write.mode(mode).partitionBy("session").option("header", "false").option("escape", '"')
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw fields of an exported text log (all session folders)."""
    raw = (spark.read.schema(RAW_SCHEMA).option("header", "false").option("escape", '"')
           .option("recursiveFileLookup", "true").csv(path))
    back = [(code, char) for char, code in reversed(LINE_BREAKS)]
    return raw.withColumn("target_id", _swap(F.col("target_id"), back)).select(*RAW_FIELDS)


def _swap(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _num(c: Column) -> Column:
    # Java's shortest repr of a double parses back to the same double.
    return c.cast("string")


# --- The same rules in SQL, for cross-checking Spark against DuckDB. ---------

def _sql_parsed() -> str:
    q = lambda f: f'"{f}"'
    fields = {
        "event_time": sql_epoch(sql_number(q("timestamp"))),
        "session_id": sql_integral(q("session_id")),
        "repeat_id": sql_integral(q("repeat_id")),
        "distance_mm": sql_number(q("distance_mm")),
        "target_id": sql_label(q("target_id")),
        "current_uA": sql_number(q("current_uA")),
        "sample_index": sql_integral(q("sample_index")),
        "ambient": sql_number(q("ambient")),
        "R": sql_number(q("R")),
        "G": sql_number(q("G")),
        "B": sql_number(q("B")),
    }
    select = ",\n    ".join(f"{expr} AS {name}" for name, expr in fields.items())
    raw_line_sql = " || ',' || ".join(f"coalesce({q(f)}, '')" for f in RAW_FIELDS)
    return f"""
log_copies AS (
  SELECT {', '.join(q(f) for f in RAW_FIELDS)}, count(*) AS copies
  FROM sensor_log GROUP BY ALL
),
log_typed AS (
  SELECT {raw_line_sql} AS raw_line, copies,
    {sql_trimmed(q('current_uA'))} AS current_text,
    {select}
  FROM log_copies
),
log_parsed AS (
  SELECT *, R + G + B AS total,
    CASE WHEN target_id = '{HEADER_TARGET}' OR current_text = '{HEADER_CURRENT}' THEN 'header'
         WHEN target_id IS NULL OR target_id IN ('', 'nan') THEN 'missing_label'
         WHEN distance_mm IS NULL OR current_uA IS NULL OR ambient IS NULL
              OR R IS NULL OR G IS NULL OR B IS NULL THEN 'missing_value'
         WHEN NOT (distance_mm > 0 AND current_uA > 0 AND R + G + B > 0) THEN 'non_physical'
    END AS reason
  FROM log_typed
),
readings AS (
  SELECT {', '.join(READING_COLUMNS)} FROM log_parsed WHERE reason IS NULL
)"""


# CTEs ``log_parsed`` (one row per distinct raw row, with its copy count and
# rejection reason) and ``readings`` (the accepted rows), for DuckDB.
READINGS_CTE_SQL = "WITH " + _sql_parsed().strip()

# Clean readings table.
CLEAN_READINGS_SQL = READINGS_CTE_SQL + "\nSELECT * FROM readings"

# Rejected raw rows with their first failed rule.
QUARANTINE_SQL = READINGS_CTE_SQL + """
SELECT raw_line, reason, copies FROM log_parsed WHERE reason IS NOT NULL"""
