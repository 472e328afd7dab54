"""End-to-end tests for the report job, report store and dashboard."""

from contextlib import suppress
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from fleetgauge import Limits
from fleetgauge.jobs.dashboard import (
    DASHBOARD_REPORTS,
    cluster_views,
    load_reports,
    refresh_dashboard,
)
from fleetgauge.jobs.reports import (
    ALL_REPORTS,
    SUMMARY_REPORTS,
    ReportJob,
    profile_feed,
)
from fleetgauge.models.scaling import fit_scaling
from fleetgauge.operators.summaries import compute_correlation_matrix, daily_summary
from fleetgauge.operators.views import compare_record_counts
from fleetgauge.sources.reports import (
    DAILY_SUMMARY,
    DRIVING_CLUSTERS,
    SAFETY_SUMMARY,
    SPEED_TRENDS,
    ReportFolder,
)
from fleetgauge.sources.store import JsonFolderStore, MongoStore
from tests.support import (
    assert_same_table,
    timestamp_at,
    read_csv_lines,
    list_data_files,
    collect_sorted_rows,
)

FEED_CSV = """VehicleID,timestamp,gps_speed,rpm,note
A/1,2024-03-16 08:00:00,90,4500,
A/1,2024-03-15 08:00:00,30,1500,"one, two"
A 1,2024-03-15T08:00:00Z,40,2000,
A 1,2024-03-15 08:00:02,0,0,
007,2024-03-15 08:00:00,60,3000,
Z,2024-03-15 08:00:00,20,1000,
Z,2024-03-15 08:05:00,-1,1000,
"""


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run a report job on `FEED_CSV` and return the job and its result."""
    root = tmp_path_factory.mktemp("job")
    (root / "feed.csv").write_text(FEED_CSV)
    job = ReportJob(
        str(root / "reports"),
        JsonFolderStore(str(root / "store")),
        collections=DASHBOARD_REPORTS,
    )
    return job, job.run_csv(spark, str(root / "feed.csv"))


def stop(report):
    raise InterruptedError(report.name)


def test_job_writes_all_reports_in_order(spark, finished):
    job, result = finished
    assert (result.loaded_rows, result.cleaned_rows) == (7, 6)
    assert result.written == [report.name for report in ALL_REPORTS]
    assert ReportFolder(spark, job.output_dir).is_finished()
    assert read_csv_lines(f"{job.output_dir}/safety_summary") == [
        ",".join(SAFETY_SUMMARY.schema.names),
        "007,0,0,0,0,0,1,1,100.0,2,Low Risk",
        "A 1,0,1,0,0,1,2,2,47.0,0,High Risk",
        "A/1,1,0,1,0,0,2,2,50.0,1,Medium Risk",
        "Z,0,0,0,0,0,1,1,100.0,2,Low Risk",
    ]


def test_profile_counts_all_rows_but_computes_stats_on_valid_rows(table):
    valid_rows = [
        ("A", timestamp_at(0), 10.0, 900.0),
        ("A", timestamp_at(1), 30.0, 2100.0),
    ]
    profile = profile_feed(
        table(
            [
                *valid_rows,
                ("A", timestamp_at(2), -1.0, 5000.0),
                (None, timestamp_at(3), 200.0, 0.0),
            ]
        )
    )
    assert (profile.loaded_rows, profile.scaling) == (
        4,
        fit_scaling(table(valid_rows), ["gps_speed", "rpm"]),
    )
    assert (
        profile.correlations == compute_correlation_matrix(table(valid_rows)).collect()
    )
    assert profile.checksum != profile_feed(table(valid_rows)).checksum
    assert profile_feed(table([(None, timestamp_at(3), 200.0, 0.0)])).correlations == []


def test_vehicles_with_colliding_trend_keys_get_separate_partitions(finished):
    partitions = sorted(Path(finished[0].output_dir).glob("speed_trends/Trend=*"))
    assert [read_csv_lines(partition)[1:] for partition in partitions] == [
        ["007,2024-03-15,007,60.0,60.0"],
        ["A 1,2024-03-15,A1,20.0,40.0"],
        ["A/1,2024-03-15,A1,30.0,30.0", "A/1,2024-03-16,A1,90.0,90.0"],
    ]


def test_run_without_valid_readings_writes_only_headers(table, tmp_path):
    job = ReportJob(str(tmp_path))
    job.run(table([("A", timestamp_at(n), n, n) for n in range(5)]))
    job.run(table([("A", None, 1, 1)]))
    for report in ALL_REPORTS:
        assert read_csv_lines(tmp_path / report.name) == (
            [] if report is SPEED_TRENDS else [",".join(report.schema.names)]
        )


def test_interrupted_run_resumes_from_written_reports(spark, table, tmp_path):
    job = ReportJob(str(tmp_path), reports=SUMMARY_REPORTS)
    folder = ReportFolder(spark, str(tmp_path))
    feed_df = table([("A", timestamp_at(-1), 50, 900), ("A", timestamp_at(0), 50, 900)])
    job.run(table([("stale", timestamp_at(0), 50, 900)]))
    with pytest.raises(InterruptedError):
        replace(job, on_written=stop).run(feed_df)
    assert not folder.is_finished()
    files_before_resume = list_data_files(folder.path(DAILY_SUMMARY))
    assert job.run(feed_df).written == ["safety_daily", "safety_summary"]
    assert folder.is_finished()
    assert list_data_files(folder.path(DAILY_SUMMARY)) == files_before_resume
    assert collect_sorted_rows(
        compare_record_counts(*map(folder.read, SUMMARY_REPORTS))
    ) == [("A", 2, 2, 2, 2, 100.0)]


@pytest.mark.parametrize(
    ("speed", "limits"),
    [(51, Limits()), (50, Limits(idle=60))],
    ids=["input", "limits"],
)
def test_interrupted_run_restarts_when_input_or_limits_change(
    table, tmp_path, speed, limits
):
    job = ReportJob(str(tmp_path), reports=SUMMARY_REPORTS[:2])
    with suppress(InterruptedError):
        replace(job, on_written=stop).run(table([("A", timestamp_at(0), 50, 900)]))
    result = replace(job, limits=limits).run(
        table([("A", timestamp_at(0), speed, 900)])
    )
    assert result.written == ["daily_summary", "safety_daily"]


def test_store_failure_affects_only_uploads_and_reads_fall_back_to_csv(
    spark, table, tmp_path, caplog
):
    # The address and password are dummy values; without the connector, no connection is attempted.
    store = MongoStore("mongodb://fleet:secret@db.invalid", "fleet")
    job = ReportJob(
        str(tmp_path), store, reports=[DAILY_SUMMARY], collections=[DAILY_SUMMARY]
    )
    result = job.run(table([("A", timestamp_at(0), 50, 900)]))
    assert (result.uploaded, result.failed_uploads) == ([], ["daily_summary"])
    loaded_reports = load_reports(spark, str(tmp_path), store)
    assert (loaded_reports.source, loaded_reports[DAILY_SUMMARY].count()) == ("csv", 1)
    assert "falling back" in caplog.text
    assert "secret" not in caplog.text


@pytest.mark.parametrize(
    ("given", "used"),
    [
        ("", "/?serverSelectionTimeoutMS=5000"),
        ("/admin?tls=true", "/admin?tls=true&serverSelectionTimeoutMS=5000"),
        ("/?serverSelectionTimeoutMS=9", "/?serverSelectionTimeoutMS=9"),
    ],
)
def test_mongo_uri_uses_default_timeout_unless_specified(given, used):
    options = MongoStore(f"mongodb://db.invalid{given}", "fleet").options(
        "daily_summary"
    )
    assert options["connection.uri"] == f"mongodb://db.invalid{used}"


def test_upload_overwrites_collection_unless_input_is_empty(spark, table, tmp_path):
    store = JsonFolderStore(str(tmp_path))
    summary_df = daily_summary(
        table(
            [
                ("A", timestamp_at(-1), 1, 1),
                ("A", timestamp_at(0), 1, 1),
                ("A ", timestamp_at(0), 0.1, 1e-9),
            ]
        )
    )
    assert store.replace(
        DAILY_SUMMARY, daily_summary(table([("stale", timestamp_at(0), 1, 1)]))
    )
    assert store.replace(DAILY_SUMMARY, summary_df)
    assert store.replace(DAILY_SUMMARY, summary_df)
    assert not store.replace(DAILY_SUMMARY, summary_df.limit(0))
    assert_same_table(store.read(spark, DAILY_SUMMARY), summary_df)
    assert (
        spark.read.json(str(tmp_path / "daily_summary"))
        .select("_id")
        .distinct()
        .count()
        == 3
    )


def test_store_reports_match_csv_reports(spark, finished):
    job, _ = finished
    store_reports = load_reports(spark, job.output_dir, job.store)
    csv_reports = load_reports(spark, job.output_dir)
    assert (store_reports.source, csv_reports.source) == ("store", "csv")
    for report in DASHBOARD_REPORTS:
        assert_same_table(store_reports[report], csv_reports[report])


# The corrupt files are synthetic test data.
@pytest.mark.parametrize(
    "content",
    [
        None,
        b"",
        b"\x00\xff\xfe junk",
        b"other,names\n1,2",
        b"VehicleID,Safety_Score\nA,high",
    ],
)
def test_missing_or_corrupt_report_loads_as_empty(spark, tmp_path, content):
    if content is not None:
        (tmp_path / "safety_summary").write_bytes(content)
    summary_df = ReportFolder(spark, str(tmp_path)).load(SAFETY_SUMMARY)
    assert (summary_df.schema, summary_df.collect()) == (SAFETY_SUMMARY.schema, [])


def test_dashboard_writes_all_views(spark, finished, tmp_path):
    views = refresh_dashboard(spark, finished[0].output_dir, "A/1", str(tmp_path))
    assert {
        folder.name: spark.read.parquet(str(folder)).count()
        for folder in tmp_path.iterdir()
    } == {
        "overview": 1,
        "vehicle_list": 4,
        "speed_trend": 2,
        "cluster_preview": 6,
        "cluster_scatter": 6,
        "safety_ranking": 4,
        "top_risky": 4,
        "event_counts": 20,
        "event_trend": 2,
        "risk_distribution": 3,
    }
    assert collect_sorted_rows(
        views["safety_ranking"], "Position", "VehicleID"
    ) == list(enumerate(["A 1", "A/1", "007", "Z"]))


def test_dashboard_handles_summary_with_missing_columns(spark, tmp_path):
    (tmp_path / "safety_summary").write_text(
        "Safety_Score,Idle_Count,VehicleID\n84.0,1,007\n"
    )
    views = refresh_dashboard(spark, str(tmp_path), None, str(tmp_path / "views"))
    assert collect_sorted_rows(views["overview"]) == [(0, 0, 84.0, "84.00")]
    assert collect_sorted_rows(views["event_counts"]) == [("007", "Idle_Count", 1)]
    assert collect_sorted_rows(views["risk_distribution"]) == []


@pytest.mark.parametrize("from_store", [False, True])
def test_checkpoint_failure_propagates_without_writing_views(
    spark, finished, tmp_path, monkeypatch, from_store
):
    def failing_checkpoint(df):
        raise PySparkException("The checkpoint folder cannot be written")

    job, _ = finished
    monkeypatch.setattr("fleetgauge.sources.reports.checkpoint", failing_checkpoint)
    with pytest.raises(PySparkException, match="cannot be written"):
        refresh_dashboard(
            spark,
            job.output_dir,
            None,
            str(tmp_path),
            job.store if from_store else None,
        )
    assert not list(tmp_path.iterdir())


def test_clusters_report_is_read_directly_from_source_files(spark, finished):
    folder = ReportFolder(spark, finished[0].output_dir)
    assert len(folder.load(DRIVING_CLUSTERS).inputFiles()) == len(
        list_data_files(folder.path(DRIVING_CLUSTERS))
    )


@pytest.mark.parametrize(
    ("label", "value", "cluster"), [("", "", None), (",Cluster", ",2", 2)]
)
def test_clusters_report_requires_only_speed_and_rpm(
    spark, tmp_path, label, value, cluster
):
    (tmp_path / "driving_clusters").write_text(
        f"rpm,gps_speed{label}\n900,44{value}\n800,41{value}\n"
    )
    views = cluster_views(ReportFolder(spark, str(tmp_path)).load(DRIVING_CLUSTERS))
    assert collect_sorted_rows(views["cluster_preview"]) == [
        (0, 44.0, 900.0, cluster),
        (1, 41.0, 800.0, cluster),
    ]
    assert collect_sorted_rows(views["cluster_scatter"]) == [(cluster, 40.0, 750.0, 2)]
