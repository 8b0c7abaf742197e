"""Incrementally refresh both silver tables as raw files arrive or are redelivered."""

from pyspark.sql import DataFrame, SparkSession

from airledger.filesystem import Location
from airledger.functions.clock import month_columns
from airledger.functions.file_names import FileNaming
from airledger.jobs.refresh import refresh_from_files
from airledger.operators.deliveries import select_csv_deliveries
from airledger.operators.matrix import (
    parse_day_lines,
    parse_line_date,
    parse_matrix_lines,
    merge_day_lines,
    filter_station_files,
)
from airledger.operators.records import (
    STATION_MONTH,
    compute_daily_stats,
    build_hourly_records,
)
from airledger.operators.skew import broadcast_if_small
from airledger.scratch import materialize, scratch_scope
from airledger.sources.bronze import BronzeStore, get_latest_versions
from airledger.sources.partitioned import joint_rewrite
from airledger.sources.silver import SilverStore
from airledger.streaming.base import StreamJob

IN_STEP, BEHIND = "in step", "behind"


class IncrementalRefreshJob(StreamJob):
    """Ingests new files into bronze and recomputes the station-months that appear in any version of those files.

    An incremental update requires silver to be in sync with bronze already. When it is not (on the first run, and while
    bronze yields no readings), the job falls back to a full rebuild. Either way, both tables are committed together.
    """

    name = "refresh-on-arrival"

    def __init__(
        self,
        spark: SparkSession,
        bronze: str,
        silver: str,
        naming: FileNaming = FileNaming(),
    ):
        super().__init__(spark, silver)
        self.bronze = BronzeStore(spark, bronze, naming)
        self.silver = SilverStore(spark, silver)
        self.naming = naming
        self.state = Location(spark, f"{self.checkpoint}/silver-state")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_csv_deliveries(stream, self.naming)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.bronze.put(batch)
        if self.state.read_marker() == IN_STEP:
            self._update(
                materialize(
                    filter_station_files(batch.select("path"), self.naming).distinct()
                )
            )
        else:
            self._rebuild()

    def run(self, stream: DataFrame) -> DataFrame:
        """Process all available files. The initial sync from bronze to silver runs even if there are none."""
        self.start(stream).awaitTermination()
        if self.state.read_marker() is None:
            with scratch_scope(self.spark):
                self._rebuild()
        return self.result()

    def result(self) -> DataFrame:
        return self.silver.daily.read()

    def _rebuild(self) -> None:
        report = refresh_from_files(
            self.bronze.files_to_parse(), self.silver, self.naming
        )
        self.state.write_marker(IN_STEP if report.replaced else BEHIND)

    def _update(self, new_files: DataFrame) -> None:
        self.silver.recover()
        join_keys = list(STATION_MONTH)
        candidate_versions = materialize(self.bronze.versions_near(new_files))
        versions = candidate_versions.select("path", "content").join(
            broadcast_if_small(new_files), "path"
        )
        dated_lines = parse_matrix_lines(versions).where(parse_line_date().isNotNull())
        affected_months = materialize(dated_lines.select(*join_keys).distinct())
        if affected_months.isEmpty():
            return

        stations = broadcast_if_small(affected_months.select("station").distinct())
        latest_files = filter_station_files(
            get_latest_versions(candidate_versions).select("path", "content"),
            self.naming,
        )
        files = latest_files.join(stations, "station", "left_semi")
        lines = parse_matrix_lines(files).join(
            broadcast_if_small(affected_months), join_keys, "left_semi"
        )
        days = materialize(
            merge_day_lines(parse_day_lines(lines)).withColumns(month_columns())
        )
        if (
            days.isEmpty()
            and self.silver.daily.read()
            .join(affected_months, join_keys, "left_anti")
            .isEmpty()
        ):
            self.state.write_marker(BEHIND)
            return

        def replace_daily_stats(existing: DataFrame) -> DataFrame:
            return existing.join(affected_months, join_keys, "left_anti").unionByName(
                compute_daily_stats(days)
            )

        with joint_rewrite(self.silver.folder) as rewrite:
            rewrite(
                self.silver.records,
                affected_months,
                lambda _: build_hourly_records(days),
                may_empty=True,
            )
            rewrite(
                self.silver.daily, affected_months, replace_daily_stats, may_empty=True
            )
