"""Data-quality reports over the capture log and the readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chromalog.schema import BATCH_KEY, CHANNELS, CONDITION, SATURATION_COUNT


def capture_quality_report(parsed_copies: DataFrame, batches: DataFrame) -> DataFrame:
    """Per parsed session (NULL its own group): raw, repeated, accepted and rejected rows.

    ``parsed_copies`` is one row per distinct raw row with ``copies`` and
    ``reason`` (see ``sources.sensor_log.parse_log``); ``batches`` the batch table.
    """
    per_session = parsed_copies.groupBy("session_id").agg(
        F.sum("copies").alias("raw_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason") == "header").alias("rejected_header"),
        F.count_if(F.col("reason") == "missing_label").alias("rejected_label"),
        F.count_if(F.col("reason") == "missing_value").alias("rejected_value"),
        F.count_if(F.col("reason") == "non_physical").alias("rejected_physical"))
    per_batch = batches.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("n") < 25).alias("short_batches"))
    joined = per_session.join(per_batch, per_session["session_id"].eqNullSafe(
        per_batch["session_id"]), "left")
    return joined.select(per_session["session_id"],
                         *[F.col(c).cast("bigint").alias(c) for c in
                           ["raw_rows", "repeated_rows", "accepted", "rejected_header",
                            "rejected_label", "rejected_value", "rejected_physical"]],
                         F.coalesce(F.col("batches"), F.lit(0)).cast("bigint").alias("batches"),
                         F.coalesce(F.col("short_batches"), F.lit(0)).cast("bigint")
                         .alias("short_batches"))


def repeated_rows_report(accepted_copies: DataFrame) -> DataFrame:
    """Batch keys with at least one log row appended more than once."""
    keyed = accepted_copies
    for k in BATCH_KEY:
        keyed = keyed.filter(F.col(k).isNotNull())
    out = keyed.groupBy(*BATCH_KEY).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"))
    out = out.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
    return out.filter(F.col("repeated") > 0)


def clipped(limit: float = SATURATION_COUNT) -> Column:
    """True where any lit channel (ambient plus its colour) reaches the top of the ADC range."""
    hit = None
    for c in CHANNELS:
        one = (F.col("ambient") + F.col(c)) >= F.lit(limit)
        hit = one if hit is None else hit | one
    return hit


def saturation_report(readings: DataFrame, limit: float = SATURATION_COUNT) -> DataFrame:
    """Readings clipped at the top of the ADC range, per condition."""
    out = readings.groupBy(*CONDITION).agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_if(clipped(limit)).alias("saturated"))
    return out.withColumn("share", F.col("saturated") / F.col("rows"))


def saturation_drift(readings: DataFrame, limit: float = SATURATION_COUNT) -> DataFrame:
    """Per session and UTC hour: saturated share and drift of the ambient mean.

    A sensor going out of range during a capture shows as a rising share of
    clipped readings, or as an ambient mean that walks away from where the
    session started: ``ambient_step`` is the change from the session's previous
    hour, ``ambient_drift`` the change from its first hour.  Readings without a
    session or a time cannot be placed in an hour and are left out.  The
    aggregate combines map-side; the window then sees one row per session-hour,
    so a long or hot session never gathers its readings in one task.
    """
    rows = readings.filter(F.col("session_id").isNotNull() & F.col("event_time").isNotNull())
    hourly = rows.groupBy("session_id", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(clipped(limit)).alias("saturated"),
        F.avg("ambient").alias("ambient_mean"))
    w = Window.partitionBy("session_id").orderBy("hour")
    return hourly.select(
        "session_id", "hour", "readings", "saturated",
        (F.col("saturated") / F.col("readings")).alias("saturated_share"), "ambient_mean",
        (F.col("ambient_mean") - F.lag("ambient_mean").over(w)).alias("ambient_step"),
        (F.col("ambient_mean") - F.first("ambient_mean").over(w)).alias("ambient_drift"))


def daily_capture_volume(readings: DataFrame) -> DataFrame:
    """Readings and batches per session and UTC day."""
    rows = readings.filter(F.col("event_time").isNotNull() & F.col("session_id").isNotNull())
    batch = F.when(F.col("repeat_id").isNotNull(),
                   F.struct(*[F.col(k) for k in BATCH_KEY if k != "session_id"]))
    return rows.groupBy("session_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(batch).alias("batches"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"))


# Coverage factor for a 95% expanded uncertainty of a normally distributed mean.
COVERAGE_95 = 1.96


def expanded_uncertainty(uncertain: DataFrame, k: float = COVERAGE_95) -> DataFrame:
    """Expanded uncertainty ``U = k u`` of each channel mean, the total and ``u_sample``."""
    cols = [(F.lit(k) * F.col(f"u_{c}")).alias(f"U_{c}") for c in ["ambient", "R", "G", "B",
                                                                   "total"]]
    return uncertain.select(*BATCH_KEY, F.lit(k).alias("k"), *cols,
                            (F.lit(k) * F.col("u_sample")).alias("U_sample"))


def capture_repeatability(batches: DataFrame) -> DataFrame:
    """Spread of batch mean totals across repeats of one condition within a session.

    ``repeat_cv`` (sample spread over mean) measures how well a capture repeats;
    the aggregate is algebraic, so a hot session combines map-side.
    """
    out = batches.groupBy("session_id", *CONDITION).agg(
        F.count(F.lit(1)).alias("repeats"),
        F.avg("total_mean").alias("mean_total"),
        F.stddev_samp("total_mean").alias("repeat_std"),
        F.avg("u_total").alias("mean_u_total"))
    return out.withColumn("repeat_cv", F.try_divide(F.col("repeat_std"), F.col("mean_total")))


def calibration_drift(session_fits: DataFrame) -> DataFrame:
    """Change of the power-law slope and intercept from one session to the next.

    The window is partitioned by colour and current, so each partition holds one
    row per session of that curve.
    """
    w = Window.partitionBy("target_id", "current_uA").orderBy("session_id")
    fits = session_fits.filter(F.col("slope").isNotNull())
    return fits.select(
        "target_id", "current_uA", "session_id",
        F.lag("session_id").over(w).alias("previous_session"), "slope", "intercept",
        (F.col("slope") - F.lag("slope").over(w)).alias("slope_change"),
        (F.col("intercept") - F.lag("intercept").over(w)).alias("intercept_change"))


def outlier_readings(readings: DataFrame, k: float = 3.0) -> DataFrame:
    """Readings whose total lies more than ``k`` sample spreads from their batch mean.

    Batch means and spreads are an algebraic aggregate joined back on the batch
    key (no window), so a batch holding many rows never sits in one task.
    ``reason`` records the rule: ``high_total`` or ``low_total``.
    """
    keyed = readings
    for c in BATCH_KEY:
        keyed = keyed.filter(F.col(c).isNotNull())
    stats = keyed.groupBy(*BATCH_KEY).agg(F.count(F.lit(1)).alias("batch_n"),
                                          F.avg("total").alias("batch_mean"),
                                          F.stddev_samp("total").alias("batch_std"))
    joined = keyed.join(stats, BATCH_KEY)
    z = F.try_divide(F.col("total") - F.col("batch_mean"), F.col("batch_std"))
    out = joined.select(*BATCH_KEY, "sample_index", "total", "batch_n", "batch_mean",
                        "batch_std", z.alias("z"))
    reason = F.when(F.col("z") > k, "high_total").when(F.col("z") < -k, "low_total")
    return out.withColumn("reason", reason).filter(F.col("reason").isNotNull())
