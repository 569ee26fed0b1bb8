"""Column expressions for double-entry ledgers: debits, credits, net amounts and income statement measures."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.functions.money import TOTAL_TYPE, total

DEBIT, CREDIT = "DEBIT", "CREDIT"
LINE_KEY = ("entry_id", "line_number")
COST_CLASSES = ("COGS", "EXPENSE")
INCOME_CLASSES = ("REVENUE", *COST_CLASSES)

# Maximum debit/credit difference that still counts as balanced, for posting and for publishing.
POSTING_TOLERANCE = Decimal("0.001")
PUBLISHING_TOLERANCE = Decimal("0.01")


def is_debit() -> Column:
    """Return true for debit lines."""
    return F.col("entry_type") == DEBIT


def is_credit() -> Column:
    """Return true for credit lines."""
    return F.col("entry_type") == CREDIT


def has_side() -> Column:
    """Return true for debit and credit lines, excluding memo lines and invalid entry types."""
    return F.col("entry_type").isin(DEBIT, CREDIT)


def debit(amount_col: str = "amount_usd") -> Column:
    """Return the amount for debit lines and null otherwise."""
    return F.when(is_debit(), F.col(amount_col))


def credit(amount_col: str = "amount_usd") -> Column:
    """Return the amount for credit lines and null otherwise."""
    return F.when(is_credit(), F.col(amount_col))


def net(amount_col: str = "amount_usd") -> Column:
    """Return the amount for debits, the negated amount for credits, and null otherwise."""
    return F.when(is_debit(), F.col(amount_col)).when(is_credit(), -F.col(amount_col))


def debit_credit_totals() -> list[Column]:
    """Return aggregate expressions for ``debit_usd`` and ``credit_usd``."""
    return [total(debit()).alias("debit_usd"), total(credit()).alias("credit_usd")]


def debit_credit_difference() -> Column:
    """Return ``debit_usd`` minus ``credit_usd``."""
    return (F.col("debit_usd") - F.col("credit_usd")).cast(TOTAL_TYPE)


def exceeds_tolerance(difference: Column | str, tolerance: Decimal) -> Column:
    """Return true if the absolute difference exceeds the tolerance."""
    return F.abs(difference) > F.lit(tolerance)


def normal_sign() -> Column:
    """Return the sign of an account's normal balance: 1 for debit, -1 for credit, 0 if unknown."""
    normal_balance = F.col("normal_balance")
    return (
        F.when(normal_balance == DEBIT, 1)
        .when(normal_balance == CREDIT, -1)
        .otherwise(0)
    )


def on_income_statement() -> Column:
    """Return true for income statement accounts."""
    return F.col("financial_statement") == "INCOME_STATEMENT"


def in_class(*classes: str) -> Column:
    """Return true for accounts in any of the given financial classes, such as REVENUE."""
    return F.col("financial_class").isin(*classes)


def in_subclass(*subclasses: str) -> Column:
    """Return true for accounts in any of the given subclasses, such as CASH."""
    return F.col("subclass").isin(*subclasses)


def income_totals(net_usd: Column) -> list[Column]:
    """Return aggregate expressions for ``revenue_usd``, ``cogs_usd`` and ``opex_usd``, based on ``financial_class``."""
    return [
        total(F.when(in_class("REVENUE"), -net_usd)).alias("revenue_usd"),
        total(F.when(in_class("COGS"), net_usd)).alias("cogs_usd"),
        total(F.when(in_class("EXPENSE"), net_usd)).alias("opex_usd"),
    ]


def gross_profit() -> Column:
    """Return ``revenue_usd`` minus ``cogs_usd``."""
    return (F.col("revenue_usd") - F.col("cogs_usd")).cast(TOTAL_TYPE)


def net_income() -> Column:
    """Return gross profit minus ``opex_usd``."""
    return (gross_profit() - F.col("opex_usd")).cast(TOTAL_TYPE)


def income_statement_columns() -> list[Column]:
    """Return the five income statement columns in report order, derived from the three income totals."""
    return [
        F.col("revenue_usd"),
        F.col("cogs_usd"),
        gross_profit().alias("gross_profit_usd"),
        F.col("opex_usd"),
        net_income().alias("net_income_usd"),
    ]
