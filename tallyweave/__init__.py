"""A multi-currency, double-entry general ledger lakehouse on Apache Spark."""
