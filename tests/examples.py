"""Helpers for example-based tests that run a query on synthetic journal lines and check hand-computed results."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

from tests import tables as t
from tests.support import assert_same_rows, in_order, to_sorted_rows


@dataclass(frozen=True)
class Example:
    """A query test case. Expected amounts are plain numbers and dates/times are strings; ``where`` filters the result."""

    query: Callable
    journal: list[dict]
    expected: list[tuple]
    where: str = "true"
    tables: dict[str, list] = field(default_factory=dict)

    def __str__(self) -> str:
        return self.query.__name__


def posting(
    entry_id: str,
    account: str | None,
    amount: float | None,
    day: str = "2025-03-12",
    **overrides
) -> dict:
    """Build the first line of a journal entry."""
    return t.line(entry_id, 1, account, amount, entry_date=day, **overrides)


def run_examples(spark, tmp_path_factory, examples: list[Example]) -> dict[str, Future]:
    """Run the examples concurrently, since a single query on so few rows leaves most cores idle."""

    def run_example(example: Example, tmp_dir) -> list[tuple]:
        data_dir = t.write_raw_tables(
            tmp_dir, journal_lines=example.journal, **example.tables
        )
        return to_sorted_rows(example.query(spark, data_dir).filter(example.where))

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            str(example): pool.submit(
                run_example, example, tmp_path_factory.mktemp(str(example))
            )
            for example in examples
        }


def assert_matches_expected(results: dict[str, Future], example: Example) -> None:
    actual = [tuple(map(_as_written, row)) for row in results[str(example)].result()]
    assert_same_rows(in_order(actual), in_order(example.expected))


def _as_written(value):
    if isinstance(value, Decimal):
        return float(value)
    return str(value) if isinstance(value, date) else value
