"""Report queries over a folder of tables."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventimpact.reports import distributions, documents, severity
from eventimpact.reports.display import COMPARISON_TABLE, IMPACT_TABLE, RAIN_SHARE_TABLE
from eventimpact.reports.landed import MAIN_REPORTS, build_landed_report
from eventimpact.reports.tally import build_report_grid, materialize_report_grid
from eventimpact.scope import MATCH_KEYS, ReportScope
from eventimpact.scratch import materialize, new_scratch_path
from eventimpact.sources.export import export
from eventimpact.sources.feeds import TRAFFIC_FEED, WEATHER_FEED
from eventimpact.sources.landing import stage_and_land
from eventimpact.sources.tables import Tables


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count traffic reports per type, most frequent first."""
    return distributions.type_distribution(Tables(spark, data_dir).traffic)


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count traffic reports per severity, in ascending severity order."""
    return distributions.severity_distribution(Tables(spark, data_dir).traffic)


def cities_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by traffic volume, with their rain report counts, to help choose which to report on."""
    tables = Tables(spark, data_dir)
    return distributions.rank_cities_by_volume(tables.traffic, tables.weather)


def city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean severity with and without rain, and the difference, per configured city and type."""
    tables = Tables(spark, data_dir)
    scope = tables.report_scope()
    return severity.city_report(_build_scoped_grid(tables, scope, scope.cities))


def city_report_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the city report as text lines, with an arrow where rain makes a noticeable difference."""
    tables = Tables(spark, data_dir)
    scope = tables.report_scope()
    grid_with_traffic = _build_scoped_grid(tables, scope, scope.cities).filter(
        "traffic_events > 0"
    )
    return COMPARISON_TABLE.lines(grid_with_traffic).select("city", "type", "line")


def rain_severity_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean severity when dry and in light, moderate and heavy rain, per impact city and configured type."""
    tables = Tables(spark, data_dir)
    scope = tables.report_scope()
    return severity.compute_intensity_impact(
        _build_scoped_grid(tables, scope, scope.impact_cities)
    )


def impact_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the rain-intensity report as fixed-width text lines."""
    tables = Tables(spark, data_dir)
    scope = tables.report_scope()
    return IMPACT_TABLE.lines(
        _build_scoped_grid(tables, scope, scope.impact_cities)
    ).select("city", "type", "line")


def rain_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportions of events in light, moderate and heavy rain, for every city and configured type."""
    tables = Tables(spark, data_dir)
    return severity.rain_proportions(
        tables.traffic, tables.weather, tables.report_types()
    )


def proportion_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each configured city's proportions of rainy events by intensity as fixed-width text lines."""
    tables = Tables(spark, data_dir)
    scope = tables.report_scope()
    return RAIN_SHARE_TABLE.lines(
        _build_scoped_grid(tables, scope, scope.cities)
    ).select("city", "type", "line")


def severity_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify whether rain noticeably raises or lowers severity, for every city and configured type."""
    tables = Tables(spark, data_dir)
    return severity.classify_severity_direction(
        tables.traffic, tables.weather, tables.report_types()
    )


def city_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the rain comparison by city and state, with state subtotals and a grand total."""
    tables = Tables(spark, data_dir)
    return severity.build_state_rollup(
        tables.traffic, tables.weather, tables.report_types()
    )


def traffic_types_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean severity per city, traffic type and weather type."""
    tables = Tables(spark, data_dir)
    return severity.severity_by_weather(tables.traffic, tables.weather)


def distribution_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the document with the overall distribution of traffic types and severities."""
    return documents.build_distribution_document(
        Tables(spark, data_dir).traffic, documents.current_run_time()
    )


def proportion_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each configured city's document of proportions by rain intensity, and print the rain-only proportions."""
    tables = Tables(spark, data_dir)
    scope = tables.report_scope()
    grid = materialize_report_grid(
        tables.traffic, tables.weather, scope.cities, scope.types
    )
    for table in RAIN_SHARE_TABLE.render(grid, scope.cities):
        print(table)
    return documents.build_proportion_documents(grid, documents.current_run_time())


def city_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each configured city's document comparing severity with and without rain."""
    tables = Tables(spark, data_dir)
    scope = tables.report_scope()
    return documents.city_documents(
        _build_scoped_grid(tables, scope, scope.cities), documents.current_run_time()
    )


def weather_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each configured city's document with the count and mean severity per traffic type and weather type."""
    tables = Tables(spark, data_dir)
    comparison = severity.scoped_severity_by_weather(
        tables.traffic, tables.weather, tables.report_scope()
    )
    return documents.weather_documents(comparison, documents.current_run_time())


def all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the distribution, proportion and city documents as one batch of JSON bodies, ready to store or export."""
    tables = Tables(spark, data_dir)
    scope = tables.report_scope()
    grid = materialize_report_grid(
        tables.traffic, tables.weather, scope.cities, scope.types
    )
    return documents.build_all_documents(
        tables.traffic, grid, scope.cities, documents.current_run_time()
    )


def landed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV files once, export each main report for both sets of join keys, and return all metrics in long format."""
    tables = Tables(spark, data_dir)
    work_dir = new_scratch_path(spark, "landed-reports")
    sources = {
        feed: tables.path(f"{feed.name}_lines") for feed in (TRAFFIC_FEED, WEATHER_FEED)
    }
    stage_and_land(spark, sources, work_dir, run_id="landing")
    scope = tables.report_scope()

    def export_and_unpivot(name: str, match_on: str) -> DataFrame:
        report = materialize(
            build_landed_report(
                spark, work_dir, name, replace(scope, match_on=match_on)
            ),
            name,
        )
        export(report, f"{work_dir}/exports/{name}-by-{match_on}", "csv")
        numeric_columns = report.drop("city", "type", "row_no").columns
        measures = [
            F.col(measure).cast("double").alias(measure) for measure in numeric_columns
        ]
        unpivoted = report.unpivot(["city", "type"], measures, "measure", "value")
        return unpivoted.select(
            F.lit(name).alias("report"), F.lit(match_on).alias("match_on"), "*"
        )

    return reduce(
        DataFrame.union,
        (
            export_and_unpivot(name, match_on)
            for name in MAIN_REPORTS
            for match_on in MATCH_KEYS
        ),
    )


def _build_scoped_grid(
    tables: Tables, scope: ReportScope, cities: Sequence[str]
) -> DataFrame:
    return build_report_grid(tables.traffic, tables.weather, cities, scope.types)
