"""End-to-end analysis pipeline, from raw CSV files to printed reports and stored documents."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventimpact.reports.display import (
    COMPARISON_TABLE,
    IMPACT_TABLE,
    RAIN_SHARE_TABLE,
    render_tables,
)
from eventimpact.reports.documents import (
    build_all_documents,
    current_run_time,
    weather_documents,
)
from eventimpact.reports.severity import scoped_severity_by_weather
from eventimpact.reports.tally import materialize_report_grid
from eventimpact.scope import ReportScope
from eventimpact.sources.feeds import TRAFFIC_FEED, WEATHER_FEED
from eventimpact.sources.landing import stage_and_land
from eventimpact.sources.staging import stage_if_absent, find_staged_copy
from eventimpact.sources.tables import SCHEMAS
from eventimpact.store.document_store import DocumentStore
from eventimpact.store.routing import (
    CITY_ANALYSIS,
    DISTRIBUTION_ANALYSIS,
    PROPORTION_ANALYSIS,
    WEATHER_ANALYSIS,
)

RUN_ANALYSES = (DISTRIBUTION_ANALYSIS, PROPORTION_ANALYSIS, CITY_ANALYSIS)


@dataclass(frozen=True)
class AnalysisRun:
    """A single pipeline run. Progress is persisted, so a run with the same id resumes where it stopped.

    Documents are first staged in the run's own directory and then committed to the store, all at once or
    by analysis type. The store commits each type together with its documents, so none is lost or
    duplicated, even if other runs are interleaved. ``all_weather`` adds the documents for all weather types.
    """

    spark: SparkSession
    work_dir: str
    store: DocumentStore
    run_id: str
    report: Callable[[str], None] = print
    all_weather: bool = False

    def is_analysed(self) -> bool:
        """Return whether the run's documents are fully staged."""
        return find_staged_copy(self.spark, self._documents_dir) is not None

    def analyse(
        self,
        traffic: DataFrame,
        weather: DataFrame,
        scope: ReportScope,
        run_time: datetime | None = None,
    ) -> None:
        """Print the reports and stage the run's documents, unless already staged. The outputs share a single join."""

        def write_documents(path: str) -> None:
            created_at = run_time or current_run_time()
            extra_documents = []
            grid = materialize_report_grid(
                traffic, weather, scope.all_cities, scope.types, scope.match_keys
            )
            self._print_reports(grid, scope)
            if self.all_weather:
                extra_documents.append(
                    weather_documents(
                        scoped_severity_by_weather(traffic, weather, scope), created_at
                    )
                )
            build_all_documents(
                traffic, grid, scope.cities, created_at, extra_documents
            ).write.parquet(path)

        stage_if_absent(self.spark, self._documents_dir, write_documents, self.run_id)

    def pending_analyses(self) -> list[str]:
        """Return the analysis types that this run has not stored yet."""
        completed = self.store.completed(self.run_id)
        analyses = (
            (*RUN_ANALYSES, WEATHER_ANALYSIS) if self.all_weather else RUN_ANALYSES
        )
        return [name for name in analyses if name not in completed]

    def store_analyses(self, analysis_types: Sequence[str]) -> None:
        """Overwrite the stored documents of these types with this run's. Types with no new documents are unchanged."""
        batch = self.documents().filter(
            F.col("analysis_type").isin(list(analysis_types))
        )
        self.store.replace_by_type(batch, origin=self.run_id, completes=analysis_types)

    def finish(self) -> int:
        """Store any pending analyses and return the total number of documents stored by this run."""
        if pending := self.pending_analyses():
            self.store_analyses(pending)
        total = self.stored_documents().count()
        self.report(f"Documents stored: {total:,}")
        return total

    def documents(self) -> DataFrame:
        """Read the documents staged by ``analyse``."""
        staged = find_staged_copy(self.spark, self._documents_dir)
        if staged is None:
            raise RuntimeError(
                f"Run {self.run_id} has no documents yet; analyse first."
            )
        return self.spark.read.schema(SCHEMAS["incoming_documents"]).parquet(
            staged.path
        )

    def stored_documents(self) -> DataFrame:
        """Read this run's documents from the store."""
        return self.store.documents().filter(F.col("origin") == self.run_id)

    @property
    def _documents_dir(self) -> str:
        return f"{self.work_dir}/runs/{self.run_id}"

    def _print_reports(self, grid: DataFrame, scope: ReportScope) -> None:
        cities = {
            IMPACT_TABLE: scope.impact_cities,
            RAIN_SHARE_TABLE: scope.cities,
            COMPARISON_TABLE: scope.cities,
        }
        for table in render_tables(grid, cities):
            self.report(table)


def run_analysis(
    spark: SparkSession,
    traffic_source: str,
    weather_source: str,
    work_dir: str,
    store_dir: str,
    scope: ReportScope = ReportScope(),
    run_id: str | None = None,
    report: Callable[[str], None] = print,
    all_weather: bool = False,
) -> AnalysisRun:
    """Stage and land both feeds under ``work_dir``, report on ``scope`` and store the documents.

    Staged copies are reused, so new input data needs a new ``work_dir``. To resume an interrupted run,
    pass the ``run_id`` that it printed at startup.
    """
    run_time = current_run_time()
    run_id = run_id or f"run-{run_time:%Y%m%d-%H%M%S-%f}"
    run = AnalysisRun(
        spark, work_dir, DocumentStore(spark, store_dir), run_id, report, all_weather
    )
    report(f"Run id: {run_id}")
    if not run.is_analysed():
        sources = {WEATHER_FEED: weather_source, TRAFFIC_FEED: traffic_source}
        weather, traffic = stage_and_land(spark, sources, work_dir, run_id)
        _report_ingestion(traffic, weather, report)
        run.analyse(traffic, weather, scope, run_time)
    run.finish()
    return run


def _report_ingestion(
    traffic: DataFrame, weather: DataFrame, report: Callable[[str], None]
) -> None:
    counts = {
        feed: df.agg(F.count("*"), F.count_if(F.col("start_time").isNull())).first()
        for feed, df in {"traffic": traffic, "weather": weather}.items()
    }
    report(
        f"Landed {counts['traffic'][0]:,} traffic records and {counts['weather'][0]:,} weather records.\n"
    )
    for feed, (_, null_start_count) in counts.items():
        if null_start_count:
            report(
                f"Warning: {null_start_count:,} {feed} records have no readable start and match nothing.\n"
            )
