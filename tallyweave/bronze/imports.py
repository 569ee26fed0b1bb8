"""Conform tables from external systems to the raw layer's schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweave.errors import SchemaError
from tallyweave.functions.text import normalize_text

# Maps short column names used by source systems to their canonical names.
COLUMN_SYNONYMS = {"timestamp": "entry_timestamp", "statement": "financial_statement"}

# Maps the six account classes in a Spanish chart of accounts to their canonical names.
CLASS_SYNONYMS = {
    "ACTIVO": "ASSET",
    "PASIVO": "LIABILITY",
    "PATRIMONIO": "EQUITY",
    "INGRESOS": "REVENUE",
    "COSTOS": "COGS",
    "GASTOS": "EXPENSE",
}


def conform_to_schema(df: DataFrame, schema: StructType, path: str) -> DataFrame:
    """Rename and cast the columns read from ``path`` to match ``schema``, and translate account classes."""
    renamed = df.withColumnsRenamed(
        {old: new for old, new in COLUMN_SYNONYMS.items() if new not in df.columns}
    )
    if missing := [name for name in schema.names if name not in renamed.columns]:
        raise SchemaError(f"{path} lacks the columns {', '.join(missing)}")
    typed = renamed.select(
        *(F.col(field.name).cast(field.dataType) for field in schema)
    )
    if "financial_class" not in schema.names:
        return typed
    translations = (
        F.when(normalize_text("financial_class") == synonym, canonical)
        for synonym, canonical in CLASS_SYNONYMS.items()
    )
    return typed.withColumn(
        "financial_class", F.coalesce(*translations, "financial_class")
    )
