"""Jobs that build, test and report from the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.errors import AuditError
from tallyweave.functions.dates import REPORTING_YEARS, FiscalYears, date_to_period
from tallyweave.gold import changes, marts, quality, staging, warehouse
from tallyweave.gold.star import PreaggregatedStarSchema, LazyStarSchema, StarSchema
from tallyweave.gold.tables import FACT_TABLE, build_ledger_fact
from tallyweave.operators.reshape import sort_report
from tallyweave.operators.sieve import KeySieve
from tallyweave.outcome import JobResult, store_reports, table_sizes
from tallyweave.session import run_concurrently
from tallyweave.silver import store
from tallyweave.sources import files, folders, metastore, monthly
from tallyweave.sources.batches import BatchStore
from tallyweave.sources.schemas import CATALOG_SCHEMAS, CLEANSED_LEDGER_SCHEMA
from tallyweave.sources.scratch import materialize, scratch_scope

DASHBOARD_DATASETS = {
    "gold_executive_pnl": marts.income_statement,
    "gold_entity_country": marts.entity_country,
    "gold_cost_center_expense": marts.cost_center_expense,
    "gold_monthly_trend": marts.monthly_trend,
}


def register_staging_view(
    spark: SparkSession,
    cleansed_dir: str,
    view: staging.StagingView,
    schema_prefix: str = "",
    repoint: bool = False,
) -> DataFrame:
    """Register a cleansed table in the ``silver`` schema and its staging view in the ``staging`` schema."""
    if view is staging.LEDGER:
        path = store.ledger_path(cleansed_dir)
        table_schema = CLEANSED_LEDGER_SCHEMA
        partition_by = monthly.PARTITION_COLUMNS
    else:
        path = store.dimension_path(cleansed_dir, view.source)
        table_schema = CATALOG_SCHEMAS[view.source]
        partition_by = ()
    folders.require_complete(spark, path)

    silver_schema = f"{schema_prefix}silver"
    staging_schema = f"{schema_prefix}staging"
    for schema in (silver_schema, staging_schema):
        metastore.create_schema(
            spark, schema, folders.join(cleansed_dir, "_schemas", schema)
        )
    table = f"{silver_schema}.{view.source}"
    metastore.register_table(
        spark, table, path, table_schema, partition_by, repoint=repoint
    )
    return metastore.create_view(
        spark, f"{staging_schema}.{view.name}", view.expressions, table
    )


def build_warehouse(
    spark: SparkSession,
    cleansed_dir: str,
    warehouse_dir: str,
    years: FiscalYears = REPORTING_YEARS,
    schema_prefix: str = "",
    with_totals: bool = False,
    repoint: bool = False,
) -> JobResult:
    """Build the star schema from the staging views, write it, and register its tables in the ``gold`` schema.

    Returns the size of each stored table. The previous release stays active until the build completes.
    The build fails if a table is already registered at another location, unless ``repoint`` is set.
    """
    warehouse.validate_catalog_registration(
        spark, warehouse_dir, f"{schema_prefix}gold", repoint
    )
    views = [
        register_staging_view(spark, cleansed_dir, view, schema_prefix, repoint)
        for view in staging.VIEWS
    ]
    register_tables = partial(
        warehouse.register_star, spark, warehouse_dir, f"{schema_prefix}gold", repoint
    )
    if warehouse.is_built(spark, warehouse_dir):
        # An interrupted build may have left the metastore pointing at the older release, which this build overwrites.
        register_tables()
    star = warehouse.write_star_schema(
        LazyStarSchema(*views, years),
        warehouse_dir,
        clustered=True,
        with_totals=with_totals,
    )
    register_tables()
    sizes = table_sizes(star.tables())
    return JobResult(sizes, {"table_sizes": sizes})


def check_warehouse(
    spark: SparkSession, warehouse_dir: str, report_dir: str | None = None
) -> JobResult:
    """Run all data quality checks on the stored star schema, and raise if any fail.

    If ``report_dir`` is set, the results and failing rows are written there regardless of the outcome.
    """
    tables = warehouse.load_star_schema(spark, warehouse_dir).tables()
    results = materialize(quality.run_checks(tables))
    if report_dir:
        store_reports(
            report_dir,
            test_results=results,
            test_failures=quality.get_failure_details(tables),
        )
    quality.require_passed(results)
    return JobResult(results, {"tests": results})


def report_results(
    spark: SparkSession, warehouse_dir: str, export_dir: str
) -> JobResult:
    """Export the yearly income statement as Parquet, along with table size and entity performance reports.

    All three outputs share a single scan of the fact table.
    """
    with scratch_scope(spark):
        star = PreaggregatedStarSchema(
            warehouse.load_star_schema(spark, warehouse_dir), ["date_key", "entity_key"]
        )
        sizes = table_sizes(
            {**star.tables(), FACT_TABLE: star.totals("date_key")},
            summed={FACT_TABLE: "line_count"},
        )
        statement, reports = run_concurrently(
            spark,
            lambda: files.write_parquet(
                marts.income_statement(star), folders.join(export_dir, "executive_pnl")
            ),
            lambda: store_reports(
                export_dir,
                table_sizes=sizes,
                entity_performance=marts.compute_entity_performance(star),
            ),
        )
    statement = sort_report(statement, "fiscal_year")
    return JobResult(statement, {**reports, "executive_pnl": statement})


def export_dashboard(
    spark: SparkSession, star: StarSchema, export_dir: str
) -> JobResult:
    """Write the four dashboard datasets as sorted JSON records, and return the headline KPIs.

    The fact table is read once, so all outputs reflect the same warehouse snapshot.
    """
    with scratch_scope(spark):
        aggregated_star = PreaggregatedStarSchema(star)

        def export_dataset(name: str) -> None:
            files.write_json(
                DASHBOARD_DATASETS[name](aggregated_star),
                folders.join(export_dir, name),
            )

        reports, *_ = run_concurrently(
            spark,
            lambda: store_reports(
                export_dir, headline_figures=marts.headline_figures(aggregated_star)
            ),
            *(partial(export_dataset, name) for name in DASHBOARD_DATASETS),
        )
    return JobResult(reports["headline_figures"], reports)


def export_dashboard_with_status(
    spark: SparkSession, warehouse_dir: str, export_dir: str
) -> JobResult:
    """Export the dashboard datasets and status summary as JSON, all from the same warehouse release.

    Returns the status summary. Failed quality checks don't abort the export, since the summary exists to report them.
    """
    star = warehouse.load_star_schema(spark, warehouse_dir)

    def export_status() -> dict[str, DataFrame]:
        reports = store_reports(
            export_dir, status=quality.build_status_summary(star.tables())
        )
        files.write_json(
            reports["status"], folders.join(export_dir, "dashboard_status")
        )
        return reports

    dashboard_result, reports = run_concurrently(
        spark, partial(export_dashboard, spark, star, export_dir), export_status
    )
    return JobResult(reports["status"], {**dashboard_result.reports, **reports})


def upsert_fact(
    lines: DataFrame, output_dir: str, schema_prefix: str = ""
) -> JobResult:
    """Merge the cleansed lines into the stored fact table, and return the inserts, updates and deletes.

    If ``output_dir`` is a warehouse, this updates the current release's fact table, stored totals and metastore entry.
    Otherwise, the first run performs an initial load and reports no changes. Changes are appended to
    ``fct_ledger_changes``, and only the affected monthly partitions are rewritten. Every run diffs
    the full table, so it also repairs partial updates from an interrupted run.
    """
    spark = lines.sparkSession
    is_warehouse = warehouse.is_built(spark, output_dir)
    star = (
        warehouse.load_star_schema(spark, output_dir)
        if is_warehouse
        else warehouse.StoredStarSchema(spark, output_dir)
    )
    path = star.path(FACT_TABLE)
    new_fact = warehouse.with_partition_columns(build_ledger_fact(lines))
    if not folders.is_complete(spark, path):
        # Rebalance before adding the four hash keys to reduce the shuffle size.
        initial_fact = warehouse.with_partition_columns(
            build_ledger_fact(monthly.rebalance_by_month(lines))
        )
        stored_fact = monthly.write_monthly(
            initial_fact, path, clustered=True, compression=files.HIGH_COMPRESSION_CODEC
        )
        return JobResult(
            changes.summarize_changes(
                changes.detect_fact_changes(stored_fact, stored_fact)
            ).limit(0)
        )

    old_fact = monthly.read_monthly(spark, path, new_fact.schema)
    fact_changes = changes.detect_fact_changes(old_fact, new_fact)
    change_feed = BatchStore(
        spark, folders.join(output_dir, f"{FACT_TABLE}_changes"), fact_changes.schema
    )
    change_batch = change_feed.append(change_feed.written.following(), fact_changes)
    changed_periods = change_batch.select(
        F.explode(
            F.array(date_to_period("old.entry_date"), date_to_period("new.entry_date"))
        )
    ).dropna()
    with star.changing_fact():
        periods = [period for (period,) in changed_periods.distinct().collect()]
        monthly.replace_months(
            changes.apply_changes(old_fact, change_batch), path, periods
        )
        keys = star.table(FACT_TABLE).select(changes.FACT_KEY)
        duplicate_candidates = KeySieve.of_repeated(keys, keys.columns).caught(keys)
        if duplicate_count := quality.find_duplicate_values(
            duplicate_candidates, changes.FACT_KEY
        ).count():
            raise AuditError(
                f"{duplicate_count} values of {changes.FACT_KEY} occur more than once in {path}"
            )
    if metastore.points_to(spark, table := f"{schema_prefix}gold.{FACT_TABLE}", path):
        metastore.register_table(
            spark, table, path, new_fact.schema, monthly.PARTITION_COLUMNS
        )
    return JobResult(
        changes.summarize_changes(change_batch),
        {"changes": change_batch.groupBy("change_type").count()},
    )
