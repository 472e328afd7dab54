"""Dashboard job that builds one small table per view from the published reports."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetgauge.operators import views
from fleetgauge.sources.reports import (
    DAILY_SUMMARY,
    DRIVING_CLUSTERS,
    SAFETY_DAILY,
    SAFETY_SUMMARY,
    Report,
    ReportFolder,
)
from fleetgauge.sources.store import STANDARD_COLLECTIONS, DocumentStore, StoreError
from fleetgauge.sources.tables import save_table
from fleetgauge.sources.workspace import checkpoint

log = logging.getLogger(__name__)

DASHBOARD_REPORTS = (DAILY_SUMMARY, SAFETY_DAILY, SAFETY_SUMMARY, DRIVING_CLUSTERS)


@dataclass(frozen=True)
class LoadedReports:
    """Report snapshots keyed by name, and the `source` they were loaded from (`store` or `csv`)."""

    source: str
    tables: dict[str, DataFrame]

    def __getitem__(self, report: Report) -> DataFrame:
        return self.tables[report.name]


def _load_stored(
    store: DocumentStore, folder: ReportFolder, report: Report
) -> DataFrame:
    df = store.load(folder.spark, report)
    if report in STANDARD_COLLECTIONS or not df.isEmpty():
        return df
    log.warning("The store has no %s; reading that report from CSV", report.name)
    return folder.load(report)


def load_reports(
    spark: SparkSession,
    report_dir: str,
    store: DocumentStore | None = None,
    reports: Sequence[Report] = DASHBOARD_REPORTS,
) -> LoadedReports:
    """Load reports from the document store, falling back to CSV if no store is given or it fails.

    Optional reports that were not uploaded are always read from CSV. A missing or unreadable file yields an
    empty DataFrame.
    """
    folder = ReportFolder(spark, report_dir)
    if store is not None:
        try:
            return LoadedReports(
                "store",
                {
                    report.name: _load_stored(store, folder, report)
                    for report in reports
                },
            )
        except StoreError as error:
            log.warning("%s; falling back to the CSV reports", error)
    status = folder.status()
    if status is not None and not status.finished:
        log.warning(
            "The latest run in %s is unfinished; it has written only %s",
            report_dir,
            status.written,
        )
    return LoadedReports(
        "csv", {report.name: folder.load(report) for report in reports}
    )


def cluster_views(driving_clusters: DataFrame) -> dict[str, DataFrame]:
    """Build the cluster preview and scatter views. `Cluster` is null if the report has only speed and rpm."""
    if "Cluster" not in driving_clusters.columns:
        driving_clusters = driving_clusters.withColumn("Cluster", lit(None).cast("int"))
    return {
        "cluster_preview": views.cluster_preview(driving_clusters),
        "cluster_scatter": checkpoint(views.cluster_scatter(driving_clusters)),
    }


def build_views(
    reports: LoadedReports, vehicle: str | None = None
) -> dict[str, DataFrame]:
    """Build all views, keyed by name. The speed trend is for `vehicle`, which defaults to the first one listed."""
    daily = reports[DAILY_SUMMARY]
    summary = reports[SAFETY_SUMMARY]
    if vehicle is None:
        vehicle = next(iter(views.get_first_vehicle_ids(daily, 1)), None)
    views_by_name = {
        "overview": views.build_fleet_overview(daily, summary),
        "vehicle_list": views.vehicle_list(daily),
        "speed_trend": views.speed_trend(daily, vehicle),
        **cluster_views(reports[DRIVING_CLUSTERS]),
        "safety_ranking": views.safety_ranking(summary),
        "top_risky": views.top_risky(summary),
        "event_counts": views.event_counts(summary),
        "event_trend": views.event_trend(reports[SAFETY_DAILY]),
    }
    # If there are no labels, build an empty distribution to overwrite stale output from a previous refresh.
    labelled = summary.to(SAFETY_SUMMARY.schema).dropna(subset="Risk_Label")
    return {**views_by_name, "risk_distribution": views.risk_distribution(labelled)}


def refresh_dashboard(
    spark: SparkSession,
    report_dir: str,
    vehicle: str | None,
    output_dir: str,
    store: DocumentStore | None = None,
) -> dict[str, DataFrame]:
    """Overwrite `<output_dir>/<view>` with each view, and return the saved views."""
    views_by_name = build_views(load_reports(spark, report_dir, store), vehicle)
    return {
        name: save_table(view, f"{output_dir}/{name}")
        for name, view in views_by_name.items()
    }
