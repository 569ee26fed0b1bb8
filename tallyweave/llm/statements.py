"""Reference SQL for the query results that SQL can express, written for DuckDB over views named after the tables."""

from importlib import resources


def _read_sql(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


NEAR_DUPLICATE_COMPONENTS = _read_sql("near_duplicate_components")
REPEATED_PASSAGES = _read_sql("repeated_passages")

# These queries omit the columns that only the operator's own algorithm can compute.
BENCHMARK_CONTAMINATION = _read_sql("benchmark_contamination")
UNIGRAM_SCORES = _read_sql("unigram_scores")
BASE_LICENSE_PHRASES = _read_sql("base_license_phrases")
BASE_QUALITY_MEASURES = _read_sql("base_quality_measures")
