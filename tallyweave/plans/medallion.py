"""End-to-end medallion pipeline, from business events to the income statement."""

import logging

from pyspark.sql import SparkSession

from tallyweave.functions.dates import REPORTING_YEARS, FiscalYears
from tallyweave.gold import marts, warehouse
from tallyweave.outcome import JobResult
from tallyweave.plans import bronze, gold, silver
from tallyweave.sources import files, folders

logger = logging.getLogger(__name__)


def run_all_layers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    years: FiscalYears = REPORTING_YEARS,
    restart: bool = False,
    schema_prefix: str = "",
) -> JobResult:
    """Run the post, cleanse, build, test and report stages, each reading the stored upstream output.

    After an interruption or a failed audit, the next call resumes at the first incomplete stage. It starts
    from the beginning after a completed run or if ``restart`` is set. Use ``restart`` after correcting inputs.
    """
    raw_dir, cleansed_dir, warehouse_dir = (
        folders.join(output_dir, layer) for layer in ("bronze", "silver", "gold")
    )
    statement_path = folders.join(output_dir, "income_statement")

    def export_statement() -> None:
        star = warehouse.load_star_schema(spark, warehouse_dir)
        files.write_parquet(
            marts.income_statement(star, with_line_count=True), statement_path
        )

    stages = {
        "post": lambda: bronze.post_ledger(spark, input_dir, raw_dir),
        "cleanse": lambda: silver.load_ledger(spark, raw_dir, cleansed_dir),
        "build": lambda: gold.build_warehouse(
            spark, cleansed_dir, warehouse_dir, years, schema_prefix
        ),
        "test": lambda: gold.check_warehouse(spark, warehouse_dir),
        "report": export_statement,
    }
    ended_runs = folders.Milestones(
        spark, folders.join(output_dir, "_progress", "ended")
    )
    if restart:
        ended_runs.record(ended_runs.following())
    run_id = ended_runs.following()
    completed_stages = folders.Milestones(
        spark, folders.join(output_dir, "_progress", f"run={run_id}")
    )
    for stage_index, (name, run_stage) in enumerate(stages.items()):
        if stage_index in completed_stages:
            logger.info("stage %s had already finished", name)
        else:
            logger.info("stage %s starts", name)
            run_stage()
            completed_stages.record(stage_index)
    ended_runs.record(run_id)

    statement = spark.read.parquet(statement_path).orderBy("fiscal_year")
    return JobResult(statement, {"income_statement": statement})
