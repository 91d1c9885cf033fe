"""Entry points that run each multi-step job end to end on a directory of tables, using a new scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventimpact.functions.clock import timestamp_ntz_literal
from eventimpact.plans.analysis_run import AnalysisRun, run_analysis
from eventimpact.plans.current_traffic import CurrentTraffic
from eventimpact.plans.incremental_report import IncrementalRainReport
from eventimpact.plans.run_summary import summarize_documents, summarize_store
from eventimpact.scratch import new_scratch_path
from eventimpact.sources.tables import Tables
from eventimpact.store.document_store import DocumentStore

DELIVERY_START = datetime(2020, 12, 1)


def rain_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis on the raw CSV files and summarize each document that it stored."""
    tables = Tables(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "run")
    DocumentStore(spark, f"{scratch_dir}/store").load(
        tables.read("stored_documents"), origin="stored"
    )
    run = run_analysis(
        spark,
        traffic_source=tables.path("traffic_lines"),
        weather_source=tables.path("weather_lines"),
        work_dir=f"{scratch_dir}/work",
        store_dir=f"{scratch_dir}/store",
        scope=tables.report_scope(),
    )
    return summarize_documents(run.stored_documents())


def resume_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run after it has stored its first analysis, resume it, and summarize the store."""
    tables = Tables(spark, data_dir)
    scope = tables.report_scope()
    scratch_dir = new_scratch_path(spark, "run")
    store = DocumentStore(spark, f"{scratch_dir}/store")
    store.load(tables.read("stored_documents"), origin="stored")

    def start_run() -> AnalysisRun:
        run = AnalysisRun(spark, f"{scratch_dir}/work", store, run_id="resumed")
        run.analyse(tables.traffic, tables.weather, scope)
        return run

    interrupted_run = start_run()
    interrupted_run.store_analyses(interrupted_run.pending_analyses()[:1])
    resumed_run = start_run()
    resumed_run.finish()
    return summarize_store(store.documents(), resumed_run.run_id)


def traffic_latest_upsert(
    spark: SparkSession, data_dir: str, delivery_start: datetime = DELIVERY_START
) -> DataFrame:
    """Load the historical traffic reports, upsert the later batch twice, and return each event's latest report."""
    history, batch = _split_history_and_delivery(
        Tables(spark, data_dir).traffic, delivery_start
    )
    current_traffic = CurrentTraffic(spark, new_scratch_path(spark, "current-traffic"))
    current_traffic.load(history)
    current_traffic.merge(batch)
    current_traffic.merge(batch)
    return current_traffic.read()


def incremental_report_refresh(
    spark: SparkSession, data_dir: str, delivery_start: datetime = DELIVERY_START
) -> DataFrame:
    """Build the rain report from the historical reports, refresh it twice with the later batch, and return it."""
    tables = Tables(spark, data_dir)
    history, batch = zip(
        _split_history_and_delivery(tables.traffic, delivery_start),
        _split_history_and_delivery(tables.weather, delivery_start),
    )
    report = IncrementalRainReport(spark, new_scratch_path(spark, "rain-report"))
    report.refresh(*history)
    report.refresh(*batch)
    report.refresh(*batch)
    return report.read()


def _split_history_and_delivery(
    reports: DataFrame, delivery_start: datetime
) -> tuple[DataFrame, DataFrame]:
    is_history = F.col("reported_at") < timestamp_ntz_literal(delivery_start)
    return reports.filter(is_history), reports.filter(~is_history)
