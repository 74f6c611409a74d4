"""Score, device and live jobs against the same results stated in SQL and run by DuckDB."""

from __future__ import annotations

import os

import pytest

from chromalog.plans import devices as dv
from chromalog.plans import live as lj
from chromalog.plans import scores as sc
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = {
    "top_class": (sc.top_class, sc.TOP_CLASS_SQL),
    "accuracy": (sc.accuracy, sc.ACCURACY_SQL),
    "classification_report": (sc.classification_report, sc.CLASSIFICATION_REPORT_SQL),
    "confusion_matrix": (sc.confusion_matrix, sc.CONFUSION_MATRIX_SQL),
    "regression_metrics": (sc.regression_metrics, sc.REGRESSION_METRICS_SQL),
    "distance_exceedance": (sc.distance_exceedance, sc.DISTANCE_EXCEEDANCE_SQL),
    "relative_exceedance": (sc.relative_exceedance, sc.RELATIVE_EXCEEDANCE_SQL),
    "residual_profile": (sc.residual_profile, sc.RESIDUAL_PROFILE_SQL),
    "flag_predictions": (sc.flag_predictions, sc.FLAG_PREDICTIONS_SQL),
    "split_coverage": (sc.split_coverage, sc.SPLIT_COVERAGE_SQL),
    "decode_reading_frames": (dv.decode_reading_frames, dv.DECODE_READING_FRAMES_SQL),
    "frame_health_by_device": (dv.frame_health_by_device, dv.FRAME_HEALTH_BY_DEVICE_SQL),
    "waveform_frame_check": (dv.waveform_frame_check, dv.WAVEFORM_FRAME_CHECK_SQL),
    "decode_waveforms": (dv.decode_waveforms, dv.DECODE_WAVEFORMS_SQL),
    "waveform_stats": (dv.waveform_stats, dv.WAVEFORM_STATS_SQL),
    "read_adc_dumps": (dv.read_adc_dumps, dv.READ_ADC_DUMPS_SQL),
    "dump_burst_means": (dv.dump_burst_means, dv.DUMP_BURST_MEANS_SQL),
    "flatten_capture_batches": (dv.flatten_capture_batches, dv.FLATTEN_CAPTURE_BATCHES_SQL),
    "capture_spread": (dv.capture_spread, dv.CAPTURE_SPREAD_SQL),
    "channel_traces": (dv.channel_traces, dv.CHANNEL_TRACES_SQL),
    "burst_means": (dv.burst_means, dv.BURST_MEANS_SQL),
    "readings_from_bursts": (dv.readings_from_bursts, dv.READINGS_FROM_BURSTS_SQL),
    "measurement_stats": (lj.measurement_stats, lj.MEASUREMENT_STATS_SQL),
    "live_sample_uncertainty": (lj.live_sample_uncertainty, lj.LIVE_SAMPLE_UNCERTAINTY_SQL),
    "measurement_report": (lj.measurement_report, lj.MEASUREMENT_REPORT_SQL),
    "live_delivery_report": (lj.live_delivery_report, lj.LIVE_DELIVERY_REPORT_SQL),
    "live_device_hourly": (lj.live_device_hourly, lj.LIVE_DEVICE_HOURLY_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder_name):
    folder = os.path.join(data_dir(), folder_name)
    job, sql = CASES[name]
    got = job(spark, folder).toPandas()
    want = duck(folder).execute(sql).fetchdf()
    assert_same_rows(got, want, rel=1e-7, abs_=1e-9)
