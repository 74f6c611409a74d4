"""Campaign and repair jobs against the same results in SQL, and what they write beside them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chromalog.plans import campaigns, repair
from chromalog.plans.log_store import folder_tag, parsed_log, readings
from chromalog.schema import READING_COLUMNS
from chromalog.session import output_path
from chromalog.sources.versions import in_service
from tests.compare import assert_same_rows
from tests.conftest import duck

JOBS = {
    campaigns.publish_dataset: campaigns.PUBLISH_DATASET_SQL, campaigns.uncertainty_coverage: campaigns.UNCERTAINTY_COVERAGE_SQL,
    campaigns.choose_drive_current: campaigns.CHOOSE_DRIVE_CURRENT_SQL, campaigns.verify_bench_devices: campaigns.VERIFY_BENCH_DEVICES_SQL,
    repair.repair_capture_metadata: repair.REPAIR_CAPTURE_METADATA_SQL,
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_equals_sql(spark, job, folder, request):
    folder = request.getfixturevalue(folder)
    got = job(spark, folder).toPandas()
    want = duck(folder).sql(JOBS[job]).df()
    assert len(got)
    assert_same_rows(got, want[list(got.columns)], rel=1e-7)


def test_published_version_holds_what_is_behind_the_batches(spark, small_dir):
    dataset = campaigns.publish_dataset(spark, small_dir)
    folder = in_service(spark, output_path(spark, "dataset", folder_tag(small_dir))).folder
    read = lambda name: spark.read.parquet(f"{folder}/{name}")
    assert read("readings").count() == dataset.agg(F.sum("n")).first()[0]
    assert [r["name"] for r in read("columns").collect()] == dataset.columns
    assert read("rejected_rows").agg(F.sum("rows")).first()[0] == parsed_log(spark, small_dir).filter("NOT accepted").count()
    doubtful = read("doubtful_readings")
    assert doubtful.filter("array_contains(reasons, 'saturated')").count() == dataset.agg(F.sum("saturated")).first()[0]


def test_no_accepted_reading_is_lost_in_the_repair(spark, odd_dir):
    found = repair.repair_capture_metadata(spark, odd_dir)
    measured = ["event_time", "sample_index", "ambient", "R", "G", "B"]
    assert readings(spark, odd_dir).select(measured).subtract(found.select(measured)).count() == 0
    changes = spark.read.parquet(output_path(spark, "reports", "repaired_fields", folder_tag(odd_dir)))
    assert changes.columns == [*READING_COLUMNS, "field", "old", "new"]
    assert changes.filter("old <=> new").count() == 0
