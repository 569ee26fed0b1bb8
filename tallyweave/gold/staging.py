"""Staging views that project the cleansed tables down to the columns the star schema needs.

Columns are defined as SQL expressions, so one definition serves both DataFrames and catalog views.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyweave.sources.schemas import ACCOUNT_ATTRIBUTES


@dataclass(frozen=True)
class StagingView:
    """Definition of a staging view: its name, cleansed source table and column expressions."""

    name: str
    source: str
    expressions: tuple[str, ...]

    def over(self, cleansed_df: DataFrame) -> DataFrame:
        """Apply the view's projection to a cleansed DataFrame."""
        return cleansed_df.selectExpr(*self.expressions)


LEDGER = StagingView(
    "stg_ledger",
    "general_ledger",
    (
        "entry_id",
        "line_number",
        "entry_date",
        "entry_timestamp",
        "entity_id",
        "cost_center_id",
        "account_code",
        "entry_type",
        "currency_code",
        "amount_local",
        "exchange_rate_to_usd",
        "amount_usd",
        "trim(document_reference) AS document_reference",
        "trim(description) AS description",
        "year",
        "month",
    ),
)
ACCOUNTS = StagingView(
    "stg_accounts", "chart_of_accounts", ("account_code", *ACCOUNT_ATTRIBUTES)
)
ENTITIES_VIEW = StagingView(
    "stg_entities", "entities", ("entity_id", "entity_name", "country", "currency")
)
COST_CENTERS_VIEW = StagingView(
    "stg_cost_centers", "cost_centers", ("cost_center_id", "cost_center_name")
)

VIEWS = (LEDGER, ACCOUNTS, ENTITIES_VIEW, COST_CENTERS_VIEW)
