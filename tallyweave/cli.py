"""Command-line interface with one subcommand per job. Arguments are derived from the job function's signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyweave.books import LedgerDataset
from tallyweave.errors import ConfigurationError, LedgerError
from tallyweave.functions.dates import FiscalYears
from tallyweave.named_queries import discover_queries
from tallyweave.outcome import JobResult
from tallyweave.plans import accounts, analyses, bronze, gold, medallion, silver
from tallyweave.session import build_session
from tallyweave.sources import files
from tallyweave.streaming import alerts, events, ledger, settlements
from tallyweave.streaming.feeds import Pace

MAX_DISPLAY_ROWS = 100


def upsert_fact(
    spark: SparkSession, data_dir: str, output_dir: str, schema_prefix: str = ""
) -> JobResult:
    """Upsert a warehouse or standalone fact table, rewriting only the months that changed."""
    return gold.upsert_fact(
        LedgerDataset(spark, data_dir).lines, output_dir, schema_prefix
    )


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    years: FiscalYears | None = None,
    as_of: date | None = None,
) -> JobResult:
    """Run a named query on a data directory and show the first rows, or write all rows to a new Parquet dataset."""
    query = discover_queries()[name]
    options = {
        option: value
        for option, value in {"years": years, "as_of": as_of}.items()
        if value
    }
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise ConfigurationError(
            f"{name} doesn't depend on {' or '.join(sorted(unsupported))}"
        )
    df = query(spark, data_dir, **options)
    if output:
        df.write.parquet(output)
        df = files.read_parquet(spark, output, df.schema)
    return JobResult(df, {name: df})


COMMANDS: dict[str, Callable[..., JobResult | DataFrame]] = {
    "run": medallion.run_all_layers,
    "post": bronze.post_ledger,
    "import": bronze.import_books,
    "audit": bronze.audit_raw_ledger,
    "ingest-csv": bronze.ingest_csv_drops,
    "export": bronze.export_ledger,
    "load": silver.load_ledger,
    "load-catalogs": silver.load_catalogs,
    "reload": silver.reload_months,
    "merge": silver.merge_arrivals,
    "compact": silver.compact_history,
    "publish": silver.publish_ledger,
    "migrate": silver.migrate_published,
    "upsert-accounts": accounts.upsert_accounts,
    "account-history": accounts.store_account_history,
    "build": gold.build_warehouse,
    "test": gold.check_warehouse,
    "report": gold.report_results,
    "dashboard": gold.export_dashboard_with_status,
    "upsert-fact": upsert_fact,
    "close": analyses.close_years,
    "adjust": analyses.adjust_closed_months,
    "sketch-documents": analyses.sketch_documents,
    "train-coding": analyses.train_coding_model,
    "forecast": analyses.forecast_revenue,
    "peer-groups": analyses.group_cost_centers,
    "stream-post": events.post_events,
    "stream-volumes": events.monitor_volumes,
    "stream-ledger": ledger.upsert_ledger,
    "stream-income": ledger.maintain_income_statement,
    "stream-balance": alerts.watch_entry_balance,
    "stream-settlements": settlements.settle_invoices,
    "query": run_query,
}


def month(text: str) -> tuple[int, int]:
    """Parse a string like 2025-11 into a (year, month) tuple."""
    first_day = datetime.strptime(text, "%Y-%m")
    return first_day.year, first_day.month


def year_range(text: str) -> FiscalYears:
    """Parse a string like 2024-2026 into a range of fiscal years."""
    first, last = text.split("-")
    return FiscalYears(int(first), int(last))


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark configuration setting in NAME=VALUE format."""
    name, value = text.split("=", 1)
    return name, value


# argparse options for job parameters that aren't free-form strings.
ARGUMENTS = {
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "see the command 'queries'",
    },
    "months": {"type": month, "nargs": "+", "help": "written like 2025-11"},
    "years": {"type": year_range, "help": "the fiscal years, written like 2024-2026"},
    "year": {"type": int},
    "last_month": {"type": int, "choices": range(1, 13)},
    "known_before": {
        "type": date.fromisoformat,
        "help": "use only rows ingested before this UTC day",
    },
    "as_of": {"type": date.fromisoformat, "help": "the reporting date"},
    "horizon": {
        "type": date.fromisoformat,
        "help": "every state from this UTC day on stays reproducible",
    },
    "first_held_out_day": {"type": date.fromisoformat},
    "strict": {
        "action": "store_true",
        "help": "write nothing if any entry is unbalanced",
    },
    "with_totals": {
        "action": "store_true",
        "help": "also store the sums that the reports need",
    },
    "repoint": {
        "action": "store_true",
        "help": "take over table names that point to other folders",
    },
    "table_format": {
        "help": "parquet, orc, or another format that the session has a data source for"
    },
    "restart": {"action": "store_true", "help": "start over instead of resuming"},
    "pace": {
        "type": lambda interval: Pace(every=interval),
        "metavar": "INTERVAL",
        "help": "keep running, with a batch for example every '10 minutes'",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, mapping required job parameters to positional arguments and the rest to options."""
    parser = argparse.ArgumentParser(
        prog="tallyweave", description="A general ledger lakehouse on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser(
        "queries", help="List every query with its purpose."
    ).set_defaults(job=None)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            options = ARGUMENTS.get(parameter.name, {})
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    default=parameter.default,
                    **options,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its reports. Return exit code 1 if the job raises a LedgerError."""
    arguments = vars(build_parser().parse_args(argv))
    job, master, spark_conf = (
        arguments.pop(name) for name in ("job", "master", "conf")
    )
    if job is None:
        for name, query in discover_queries().items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyweave").setLevel(logging.INFO)
    try:
        result = job(build_session(master, dict(spark_conf)), **arguments)
    except LedgerError as error:
        print(f"tallyweave: {error}", file=sys.stderr)
        return 1
    job_result = result if isinstance(result, JobResult) else JobResult(result)
    for title, report in (
        job_result.reports or {"stored": job_result.rows.groupBy().count()}
    ).items():
        print(title.replace("_", " "))
        report.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
