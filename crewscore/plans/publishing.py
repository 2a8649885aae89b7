"""Publish results as named views, report files and a delivery manifest."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crewscore.folders import Folder
from crewscore.functions.text import quoted
from crewscore.model.datasets import KEY
from crewscore.model.labels import OVERDUE_VIEW_LABELS, SCORECARD_VIEW_LABELS
from crewscore.model.policy import DEFAULT_STYLE, ReportStyle
from crewscore.operators.pages import render_page_parts
from crewscore.operators.reports import delivery_manifest, apply_display_labels
from crewscore.session import run_in_parallel
from crewscore.sources.report_files import (
    read_reports,
    report_folder,
    write_pages,
    write_reports,
)
from crewscore.sources.warehouse import Snapshot

SCORECARD = "scorecard"
OVERDUE = "overdue"


def publish_views(scorecard: DataFrame, overdue: DataFrame) -> None:
    """Create or replace the ``scorecard`` and ``overdue`` temp views, using display labels as column names."""
    apply_display_labels(scorecard, SCORECARD_VIEW_LABELS).createOrReplaceTempView(
        SCORECARD
    )
    apply_display_labels(overdue, OVERDUE_VIEW_LABELS).createOrReplaceTempView(OVERDUE)


def publish_to_catalog(tables: Snapshot, namespace: str) -> None:
    """Create or replace both views in a catalog ``namespace``, creating the namespace if needed.

    The views read one commit's files, so any session using the catalog can query them, and they return the
    same rows until the next run commits and publishes. ``namespace`` may be a dot-separated multipart name.
    """
    spark = tables.spark
    quoted_namespace = ".".join(map(quoted, namespace.split(".")))
    location = (tables.root / "views").path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quoted_namespace} LOCATION '{location}'"
    )
    order_by_urgency = f"ORDER BY due_gap_s NULLS LAST, {KEY}"
    for name, labels, order_by in (
        (SCORECARD, SCORECARD_VIEW_LABELS, ""),
        (OVERDUE, OVERDUE_VIEW_LABELS, order_by_urgency),
    ):
        columns = ", ".join(
            f"{column} AS {quoted(label)}" for column, label in labels.items()
        )
        source = f"parquet.{quoted(tables.location(name))}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_namespace}.{name} AS SELECT {columns} FROM {source} {order_by}"
        )


@dataclass(frozen=True)
class Outbox:
    """The output of one run. Each run gets its own folder, so it never serves an earlier run's stale reports."""

    folder: Folder

    @classmethod
    def create(
        cls, spark: SparkSession, output_folder: str, as_of: datetime
    ) -> "Outbox":
        return cls(
            Folder(spark, str(output_folder))
            .qualified()
            .fresh(f"{as_of:%Y%m%d_%H%M%S}")
        )

    def write_reports(self, report: DataFrame) -> None:
        write_reports(report, (self.folder / "reports").path)

    def read_reports(self) -> DataFrame:
        return read_reports(self.folder.spark, (self.folder / "reports").path)

    def write_manifest(self, manifest: DataFrame) -> None:
        manifest.write.parquet((self.folder / "manifest").path)

    def read_manifest(self) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / "manifest").path)

    def fill(
        self,
        report: DataFrame,
        recipients: DataFrame,
        as_of: datetime,
        style: ReportStyle = DEFAULT_STYLE,
    ) -> None:
        """Write the reports and their pages, then the manifest containing the attachment paths."""
        reports_path = (self.folder / "reports").path
        pages_path = (self.folder / "pages").path
        jobs = [
            partial(delivery_manifest, report, recipients, as_of, style),
            partial(self.write_reports, report),
            partial(write_pages, render_page_parts(report), pages_path),
        ]
        manifest, *_ = run_in_parallel(self.folder.spark, jobs)
        attachment_columns = {
            "report_folder": report_folder(reports_path),
            "page_folder": report_folder(pages_path),
        }
        self.write_manifest(manifest.withColumns(attachment_columns))
