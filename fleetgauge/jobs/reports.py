"""Report job that publishes reports and document store collections from a feed of readings."""

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from fleetgauge.models.risk import label_risk
from fleetgauge.models.scaling import (
    Scaling,
    column_statistics,
    scaling_from_statistics,
)
from fleetgauge.models.styles import FEATURES, driving_clusters, fit_styles
from fleetgauge.operators import events, summaries, views
from fleetgauge.operators.cleaning import (
    union_feeds,
    is_valid,
    needs_parsing,
    typed_readings,
)
from fleetgauge.operators.scoring import with_scores
from fleetgauge.rules import DEFAULT_LIMITS, DEFAULT_WEIGHTS, Limits, Weights
from fleetgauge.sources.csv_files import read_text_tables
from fleetgauge.sources.reports import (
    CORRELATION,
    DAILY_SUMMARY,
    DRIVING_CLUSTERS,
    SAFETY_DAILY,
    SAFETY_SUMMARY,
    SPEED_TRENDS,
    Report,
    ReportFolder,
    RunStatus,
)
from fleetgauge.sources.store import STANDARD_COLLECTIONS, DocumentStore, StoreError
from fleetgauge.sources.tables import create_literal_table, repartition_small_table
from fleetgauge.sources.workspace import checkpoint, staged

log = logging.getLogger(__name__)

SUMMARY_REPORTS = (DAILY_SUMMARY, SAFETY_DAILY, SAFETY_SUMMARY)
ALL_REPORTS = (*SUMMARY_REPORTS, DRIVING_CLUSTERS, CORRELATION, SPEED_TRENDS)


@dataclass(frozen=True)
class ReportRun:
    """Summary of a run. `written` excludes reports already completed by an interrupted run."""

    loaded_rows: int
    cleaned_rows: int
    written: list[str]
    uploaded: list[str]
    failed_uploads: list[str]


@dataclass(frozen=True)
class FeedProfile:
    """Row count and checksum of a whole feed, plus statistics for its valid readings."""

    loaded_rows: int
    checksum: Decimal | None
    scaling: Scaling
    correlations: list[Row]


def profile_feed(typed_feed: DataFrame) -> FeedProfile:
    """Compute the feed-level counts, checksum and statistics that the reports need, in a single pass."""
    row_hash = F.hash(*typed_feed.columns).cast("decimal(10, 0)").alias("row_hash")
    features_df = typed_feed.select(
        row_hash, *[when(is_valid(), col(name)).alias(name) for name in FEATURES]
    )
    total_aggs = (count("*"), count(FEATURES[0]), F.sum("row_hash"))
    stat_aggs = (
        column_statistics(FEATURES),
        summaries.build_correlation_array(FEATURES),
    )
    n_loaded, n_valid, checksum, stats, correlations = features_df.agg(
        *total_aggs, *stat_aggs
    ).first()
    return FeedProfile(
        n_loaded,
        checksum,
        scaling_from_statistics(stats, FEATURES, n_valid),
        correlations if n_valid else [],
    )


@dataclass
class _ReportTables:
    """Report DataFrames, exposed by report name as lazily computed, cached properties."""

    readings: DataFrame
    profile: FeedProfile
    limits: Limits
    weights: Weights

    def of(self, report: Report) -> DataFrame:
        return getattr(self, report.name)

    @cached_property
    def daily_summary(self) -> DataFrame:
        return checkpoint(summaries.daily_summary(self.readings))

    @cached_property
    def safety_daily(self) -> DataFrame:
        return checkpoint(events.safety_daily(self.readings, self.limits))

    @cached_property
    def safety_summary(self) -> DataFrame:
        return label_risk(
            with_scores(events.sum_counts_by_vehicle(self.safety_daily), self.weights)
        )

    @cached_property
    def driving_clusters(self) -> DataFrame:
        return driving_clusters(
            repartition_small_table(self.readings),
            fit_styles(self.readings, scaling=self.profile.scaling),
        )

    @cached_property
    def correlation(self) -> DataFrame:
        return create_literal_table(
            self.readings.sparkSession, self.profile.correlations, CORRELATION.schema
        )

    @cached_property
    def speed_trends(self) -> DataFrame:
        return views.speed_trends(
            self.daily_summary, views.get_first_vehicle_ids(self.daily_summary)
        )


@dataclass(frozen=True)
class ReportJob:
    """Cleans a feed, overwrites `reports` in `output_dir` and replaces `collections` in the store.

    Progress is recorded in the output folder. When an interrupted run is restarted with the same input and
    settings, it skips the reports already completed. A store failure affects only the collection uploads.
    `on_written` is called after each report is written.
    """

    output_dir: str
    store: DocumentStore | None = None
    reports: Sequence[Report] = ALL_REPORTS
    collections: Sequence[Report] = STANDARD_COLLECTIONS
    limits: Limits = DEFAULT_LIMITS
    weights: Weights = DEFAULT_WEIGHTS
    iso_times: bool = True
    on_written: Callable[[Report], None] | None = None

    def run_csv(
        self, spark: SparkSession, input_path: str, multiline: bool = False
    ) -> ReportRun:
        """Run on a CSV file or folder, using each file's header. Fails if the path or a required column is missing."""
        return self.run(union_feeds(read_text_tables(spark, input_path, multiline)))

    def run(self, feed: DataFrame) -> ReportRun:
        typed_feed = typed_readings(feed, iso_times=self.iso_times)
        # The reports scan the feed several times, so stage the parsed rows to avoid reparsing them.
        with (
            staged(typed_feed) if needs_parsing(feed) else nullcontext(typed_feed)
        ) as readings:
            profile = profile_feed(readings)
            loaded_rows = profile.loaded_rows
            cleaned_rows = profile.scaling.rows
            log.info(
                "Loaded %d rows, of which %d are valid readings",
                loaded_rows,
                cleaned_rows,
            )
            tables = _ReportTables(
                readings.filter(is_valid()), profile, self.limits, self.weights
            )
            fingerprint = f"{loaded_rows} rows, checksum {profile.checksum}, {self.limits}, {self.weights}"
            written = self._write(
                ReportFolder(feed.sparkSession, self.output_dir), tables, fingerprint
            )
            uploaded, failed = self._upload(tables)
        return ReportRun(loaded_rows, cleaned_rows, written, uploaded, failed)

    def _write(
        self, folder: ReportFolder, tables: _ReportTables, fingerprint: str
    ) -> list[str]:
        previous = folder.status()
        can_resume = (
            previous is not None
            and not previous.finished
            and previous.fingerprint == fingerprint
        )
        status = RunStatus(
            fingerprint,
            [report.name for report in self.reports],
            previous.written if can_resume else [],
        )
        folder.record(status)
        remaining = [
            report for report in self.reports if report.name not in status.written
        ]
        for report in remaining:
            if report is SPEED_TRENDS:
                folder.write_trends(tables.speed_trends)
            else:
                folder.write(report, tables.of(report))
            status = replace(status, written=[*status.written, report.name])
            folder.record(status)
            log.info("Wrote %s", folder.path(report))
            if self.on_written:
                self.on_written(report)
        return [report.name for report in remaining]

    def _upload(self, tables: _ReportTables) -> tuple[list[str], list[str]]:
        uploaded, failed = [], []
        for report in self.collections if self.store else ():
            try:
                if self.store.replace(report, tables.of(report)):
                    log.info("Replaced the collection %s", report.name)
                    uploaded.append(report.name)
            except StoreError:
                log.exception(
                    "The upload of %s failed; the CSV reports are complete", report.name
                )
                failed.append(report.name)
        return uploaded, failed
