"""Standardization of the master data catalogs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.text import normalize_text, trim_whitespace

_UPPER_CASE_COLUMNS = (
    "financial_statement",
    "financial_class",
    "subclass",
    "normal_balance",
    "currency",
)


def cleanse_catalog(catalog: DataFrame) -> DataFrame:
    """Trim all string columns and uppercase classifications and currencies. Nulls are preserved."""
    string_columns = [
        name for name, data_type in catalog.dtypes if data_type == "string"
    ]
    expressions = {
        name: (
            normalize_text(name)
            if name in _UPPER_CASE_COLUMNS
            else trim_whitespace(name)
        )
        for name in string_columns
    }
    return catalog.withColumns(expressions)


def union_catalogs(catalogs: Mapping[str, DataFrame]) -> DataFrame:
    """Union catalogs into one DataFrame. The first two columns of each must be its code and name."""
    labeled_catalogs = [
        catalog.toDF("code", "name", *catalog.columns[2:]).select(
            F.lit(name).alias("catalog"), "*"
        )
        for name, catalog in catalogs.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labeled_catalogs,
    )


def with_account_attributes(
    lines: DataFrame, accounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join account attributes from the catalog, replacing any source columns with the same names."""
    attribute_columns = [name for name in accounts.columns if name != "account_code"]
    return lines.drop(*attribute_columns).join(accounts, "account_code", how)
