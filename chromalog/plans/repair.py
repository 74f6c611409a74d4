"""Repair of damaged capture fields from the other readings of the same batch.

A batch is logged under one timestamp. Its readings agree on session, repeat, distance, colour
and current unless a field was damaged on the serial line, so a value that most of them share is
the batch's value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromalog.functions.parse import label_missing
from chromalog.plans.log_store import folder_tag, parsed_log
from chromalog.schema import READING_COLUMNS
from chromalog.session import materialize, output_path
from chromalog.sources.sensor_log import READINGS_CTE_SQL

#: Fields that a batch shares, and when a value of theirs may be taken over.
SHARED = {
    "session_id": "session_id IS NOT NULL", "repeat_id": "repeat_id IS NOT NULL", "distance_mm": "distance_mm > 0",
    "target_id": "target_id NOT IN ('', 'nan')", "current_uA": "current_uA > 0",
}


def repaired_readings(parsed: DataFrame) -> DataFrame:
    """Distinct log rows with the fields that more than half of their batch agrees on.

    ``parsed`` has one row for each distinct log row, header lines left out. Adds ``was``, the
    former value of each field that changed, as text. Votes are counted before they are joined
    to the rows, so a timestamp shared by very many rows is no burden.
    """
    timed = parsed.withColumn("batch", F.when(F.col("event_time") > F.timestamp_seconds(F.lit(0)), F.col("event_time")))
    ballots = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.when(F.expr(valid), F.col(f).cast("string")).alias("value")) for f, valid in SHARED.items()]))
    votes = timed.filter("batch IS NOT NULL").select("batch", ballots.alias("b")).groupBy("batch", "b.field", "b.value").count()
    votes = votes.groupBy("batch", "field").agg(F.sum("count").alias("rows"), F.max_by("value", F.when(F.col("value").isNotNull(), F.col("count"))).alias("value"),
                                                F.max(F.when(F.col("value").isNotNull(), F.col("count"))).alias("most"))
    agreed = votes.filter("2 * most > rows").groupBy("batch").agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("agreed"))
    both = timed.join(agreed, "batch", "left")
    new = {f: F.coalesce(F.col("agreed")[f].cast(parsed.schema[f].dataType), F.col(f)) for f in SHARED}
    was = F.filter(F.array(*[F.when(~new[f].eqNullSafe(F.col(f)), F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("old"), new[f].cast("string").alias("new")))
                             for f in SHARED]), lambda x: x.isNotNull())
    return both.select(*[new.get(c, F.col(c)).alias(c) for c in READING_COLUMNS], was.alias("was"))


def repair_capture_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Readings accepted after the repair; ``repaired`` counts the fields that changed.

    Writes every changed field with its old and new value below ``reports``.
    """
    rows = materialize(repaired_readings(parsed_log(spark, folder).filter("reason IS DISTINCT FROM 'header'")))
    changes = rows.select(*READING_COLUMNS, F.explode("was").alias("change")).select(*READING_COLUMNS, "change.*")
    changes.write.mode("overwrite").parquet(output_path(spark, "reports", "repaired_fields", folder_tag(folder)))
    sound = ~label_missing(F.col("target_id")) & F.expr("distance_mm > 0 AND current_uA > 0 AND total > 0 AND ambient IS NOT NULL")
    # Rows that became equal are copies of one reading.
    return rows.filter(sound).groupBy(*READING_COLUMNS).agg(F.min(F.size("was")).cast("bigint").alias("repaired"))


# --- The same result in SQL (DuckDB over sensor_log). -----------------------------


def _agreed(field: str, valid: str) -> str:
    return f"""(SELECT any_value(v) FROM (SELECT "{field}" AS v, count(*) AS k FROM typed o WHERE o.event_time = t.event_time AND {valid} GROUP BY 1)
      WHERE 2 * k > (SELECT count(*) FROM typed o WHERE o.event_time = t.event_time))"""


REPAIR_CAPTURE_METADATA_SQL = f"""{READINGS_CTE_SQL},
typed AS (SELECT * FROM log_parsed WHERE reason IS DISTINCT FROM 'header'),
agreed AS (SELECT event_time, {', '.join(f'{_agreed(f, v)} AS "new_{f}"' for f, v in SHARED.items())}
  FROM (SELECT DISTINCT event_time FROM typed WHERE event_time > TIMESTAMP '1970-01-01') t),
fixed AS (
  SELECT typed.* REPLACE ({', '.join(f'coalesce("new_{f}", typed."{f}") AS "{f}"' for f in SHARED)}),
    {' + '.join(f'CAST(coalesce("new_{f}", typed."{f}") IS DISTINCT FROM typed."{f}" AS BIGINT)' for f in SHARED)} AS repaired
  FROM typed LEFT JOIN agreed USING (event_time))
SELECT {', '.join(READING_COLUMNS)}, min(repaired) AS repaired FROM fixed
WHERE target_id NOT IN ('', 'nan') AND distance_mm > 0 AND current_uA > 0 AND total > 0 AND ambient IS NOT NULL
GROUP BY {', '.join(READING_COLUMNS)}"""
