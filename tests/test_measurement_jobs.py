"""Capture-log jobs against the same results stated in SQL and run by DuckDB."""

from __future__ import annotations

import pytest

from chromalog.plans import measurements as m
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = {
    "ingest_sensor_log": (m.ingest_sensor_log, m.CLEAN_READINGS_SQL),
    "quarantine_sensor_log": (m.quarantine_sensor_log, m.QUARANTINE_SQL),
    "summarise_batches": (m.summarise_batches, m.BATCH_TABLE_SQL),
    "batch_means": (m.batch_means, m.BATCH_MEANS_SQL),
    "batch_total_spread": (m.batch_total_spread, m.BATCH_TOTAL_SPREAD_SQL),
    "standard_errors": (m.standard_errors, m.STANDARD_ERRORS_SQL),
    "total_uncertainty": (m.total_uncertainty, m.TOTAL_UNCERTAINTY_SQL),
    "batch_features": (m.batch_features, m.BATCH_FEATURES_SQL),
    "reading_features": (m.reading_features, m.READING_FEATURES_SQL),
    "log_share_features": (m.log_share_features, m.LOG_SHARE_FEATURES_SQL),
    "snr_features": (m.snr_features, m.SNR_FEATURES_SQL),
    "drive_current_codes": (m.drive_current_codes, m.DRIVE_CURRENT_CODES_SQL),
    "colour_one_hot": (m.colour_one_hot, m.COLOUR_ONE_HOT_SQL),
    "label_encoding": (m.label_encoding, m.LABEL_ENCODING_SQL),
    "feature_uncertainty": (m.feature_uncertainty, m.FEATURE_UNCERTAINTY_SQL),
    "systematic_uncertainty": (m.systematic_uncertainty, m.SYSTEMATIC_UNCERTAINTY_SQL),
    "total_noise_terms": (m.total_noise_terms, m.TOTAL_NOISE_TERMS_SQL),
    "sample_uncertainty": (m.sample_uncertainty, m.SAMPLE_UNCERTAINTY_SQL),
    "uncertainty_threshold": (m.uncertainty_threshold, m.UNCERTAINTY_THRESHOLD_SQL),
    "logistic_weights": (m.logistic_weights, m.LOGISTIC_WEIGHTS_SQL),
    "weight_summary": (m.weight_summary, m.WEIGHT_SUMMARY_SQL),
    "inverse_variance_weights": (m.inverse_variance_weights, m.INVERSE_VARIANCE_WEIGHTS_SQL),
    "attach_batch_uncertainty": (m.attach_batch_uncertainty, m.ATTACH_BATCH_UNCERTAINTY_SQL),
    "training_slice": (m.training_slice, m.TRAINING_SLICE_SQL),
    "range_split": (m.range_split, m.RANGE_SPLIT_SQL),
    "response_curves": (m.response_curves, m.RESPONSE_CURVES_SQL),
    "ordered_curves": (m.ordered_curves, m.ORDERED_CURVES_SQL),
    "calibrate_power_law": (m.calibrate_power_law, m.CALIBRATE_POWER_LAW_SQL),
    "fitted_curves": (m.fitted_curves, m.FITTED_CURVES_SQL),
    "session_power_law": (m.session_power_law, m.SESSION_POWER_LAW_SQL),
    "estimate_distance_loglog": (m.estimate_distance_loglog, m.ESTIMATE_DISTANCE_LOGLOG_SQL),
    "estimate_distance_quadratic": (m.estimate_distance_quadratic,
                                    m.ESTIMATE_DISTANCE_QUADRATIC_SQL),
    "calibration_coverage": (m.calibration_coverage, m.CALIBRATION_COVERAGE_SQL),
    "condition_signal_quantiles": (m.condition_signal_quantiles,
                                   m.CONDITION_SIGNAL_QUANTILES_SQL),
    "saturation_report": (m.saturation_report, m.SATURATION_REPORT_SQL),
    "saturation_drift": (m.saturation_drift, m.SATURATION_DRIFT_SQL),
    "daily_capture_volume": (m.daily_capture_volume, m.DAILY_CAPTURE_VOLUME_SQL),
    "capture_quality_report": (m.capture_quality_report, m.CAPTURE_QUALITY_REPORT_SQL),
    "repeated_rows_report": (m.repeated_rows_report, m.REPEATED_ROWS_REPORT_SQL),
    "export_readings_csv": (m.export_readings_csv, m.CLEAN_READINGS_SQL),
    "expanded_uncertainty": (m.expanded_uncertainty, m.EXPANDED_UNCERTAINTY_SQL),
    "capture_repeatability": (m.capture_repeatability, m.CAPTURE_REPEATABILITY_SQL),
    "calibration_drift": (m.calibration_drift, m.CALIBRATION_DRIFT_SQL),
    "outlier_readings": (m.outlier_readings, m.OUTLIER_READINGS_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder_name):
    import os
    from tests.conftest import data_dir
    folder = os.path.join(data_dir(), folder_name)
    job, sql = CASES[name]
    got = job(spark, folder).toPandas()
    want = duck(folder).execute(sql).fetchdf()
    assert_same_rows(got, want, rel=1e-7, abs_=1e-9)
