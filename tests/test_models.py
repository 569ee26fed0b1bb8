"""Test model accuracy on held-out data."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyweave.books import LedgerDataset
from tallyweave.errors import ConvergenceError
from tallyweave.functions.text import extract_first_document_ref
from tallyweave.models import anomalies, coding, forecast, peers, queries, receipts
from tallyweave.sources.scratch import materialize
from tests import tables as t
from tests.support import assert_same_rows, to_sorted_rows, select

IN_2026 = "entry_date >= DATE'2026-01-01'"


@pytest.fixture(scope="module")
def books(spark, sample_dir):
    return LedgerDataset(spark, sample_dir)


def test_coding_beats_majority_baseline_without_label_leakage(
    books, sample_dir, tmp_path
):
    result = coding.train_and_evaluate(
        books.lines, books.accounts, str(tmp_path / "plain")
    )
    report = result.reports["account_coding_accuracy"].first()
    assert report.accuracy > report.baseline_accuracy + 0.2
    holdout_filter = "entry_type = 'DEBIT' AND financial_class IN ('COGS', 'EXPENSE') AND year >= 2026"
    expected = select(
        sample_dir,
        f"SELECT entry_id, line_number, account_code FROM classified WHERE {holdout_filter}",
    )
    assert (
        to_sorted_rows(result.rows, "entry_id", "line_number", "account_code")
        == expected
    )

    is_relabelled = F.expr(IN_2026) & F.col("account_code").isin(
        [code for *_, code in expected]
    )
    masked_label = F.when(is_relabelled, expected[0][2]).otherwise(
        F.col("account_code")
    )
    relabelled_df = books.lines.withColumn("account_code", masked_label)
    relabelled_result = coding.train_and_evaluate(
        relabelled_df, books.accounts, str(tmp_path / "relabelled")
    )
    prediction_cols = ("entry_id", "line_number", "predicted_account", "confidence")
    assert_same_rows(
        to_sorted_rows(relabelled_result.rows, *prediction_cols),
        to_sorted_rows(result.rows, *prediction_cols),
    )


def test_coding_handles_nulls_and_insufficient_training_data(spark, tmp_path):
    null_features = dict.fromkeys(("description", "entity_id", "cost_center_id"))
    null_line = t.line("NEW", 1, t.RENT, None, entry_date="2026-02-01", **null_features)
    no_training_dir = t.write_raw_tables(
        tmp_path / "untrained", journal_lines=[null_line]
    )
    assert to_sorted_rows(queries.account_coding_model(spark, no_training_dir)) == [
        ("NEW", 1, t.RENT, None, None)
    ]
    single_class_dir = t.write_raw_tables(
        tmp_path / "one", journal_lines=[null_line, t.line("OLD", 1, t.WAGES, 5.0)]
    )
    assert to_sorted_rows(queries.account_coding_model(spark, single_class_dir)) == [
        ("NEW", 1, t.RENT, t.WAGES, 1.0)
    ]


def test_forecast_beats_prior_year_baseline_without_data_leakage(books, tmp_path):
    result = forecast.forecast_and_evaluate(
        books.lines, books.accounts, str(tmp_path / "all")
    )
    errors = result.reports["revenue_forecast_error"].first()
    assert errors.forecast_error_usd <= 0.95 * errors.baseline_error_usd
    train_only_result = forecast.forecast_and_evaluate(
        books.lines.filter(f"NOT {IN_2026}"), books.accounts, str(tmp_path / "blind")
    )
    prediction_cols = ("entity_id", "year_month", "forecast_usd")
    assert_same_rows(
        to_sorted_rows(train_only_result.rows, *prediction_cols),
        to_sorted_rows(result.rows, *prediction_cols),
    )


def test_forecast_uses_entity_growth_and_seasonality_when_variance_is_low(spark):
    patterns = {
        "growing": (3.0, lambda month: 100.0 * month),
        "shrinking": (0.3, lambda month: 900.0 - 50 * month),
    }
    rows = [
        (entity_id, month, level(month), level(month) * growth, 0.0)
        for entity_id, (growth, level) in patterns.items()
        for month in range(1, 13)
    ]
    history_df = spark.createDataFrame(
        rows,
        "entity_id string, month int, earlier double, later double, variance double",
    )
    for row in forecast.forecast(history_df).collect():
        assert row.forecast_usd == pytest.approx(row.later * patterns[row.entity_id][0])


def test_forecast_is_flat_for_new_entity(spark):
    rows = [("new", month, 0.0, 100.0, 0.0) for month in range(1, 13)]
    history_df = spark.createDataFrame(
        rows,
        "entity_id string, month int, earlier double, later double, variance double",
    )
    assert [
        row.forecast_usd for row in forecast.forecast(history_df).collect()
    ] == pytest.approx([100] * 12)


def test_forecast_is_robust_to_outlier_invoice(spark, tmp_path):
    days = [f"{year}-{month:02d}-10" for year in (2024, 2025) for month in range(1, 13)]
    recurring_lines = [
        t.line(day, line_number, t.SALES, -100.0, entry_date=day)
        for day in days
        for line_number in range(10)
    ]
    outlier_line = t.line("ONCE", 1, t.SALES, -5000.0, entity_id="TWIN")
    data_dir = t.write_raw_tables(
        tmp_path, journal_lines=[*recurring_lines, outlier_line]
    )
    for entity_id, predicted in to_sorted_rows(
        queries.revenue_forecast(spark, data_dir), "entity_id", "forecast_usd"
    ):
        assert predicted == pytest.approx(1000 if entity_id == "HOME" else 0, abs=100)


def test_forecast_includes_actual_revenue(spark, awkward_dir):
    expected = select(
        awkward_dir,
        """SELECT entity_id, m.year_month,
            coalesce(sum(revenue) FILTER (c.year_month = m.year_month), 0),
            coalesce(sum(revenue) FILTER (year = 2025 AND month = month(first_day)), 0)
        FROM classified AS c, months AS m
        WHERE financial_class = 'REVENUE' AND entity_id IS NOT NULL AND m.year_month BETWEEN '2026-01' AND '2026-08'
        GROUP BY entity_id, m.year_month HAVING bool_or(year IN (2024, 2025))""",
    )
    actual = to_sorted_rows(queries.revenue_forecast(spark, awkward_dir))
    assert [row[:4] for row in actual] == expected
    assert all(math.isfinite(row[4]) for row in actual)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_cost_centers_are_assigned_to_nearest_centroid(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    spend = defaultdict(dict)
    for entity_id, cost_center_id, subclass, amount in select(
        data_dir,
        """SELECT entity_id, cost_center_id, subclass, sum(amount_usd) FROM classified
        WHERE entry_type = 'DEBIT' AND financial_class = 'EXPENSE' AND amount_usd > 0
            AND entity_id IS NOT NULL AND cost_center_id IS NOT NULL AND subclass IS NOT NULL GROUP BY ALL""",
    ):
        spend[entity_id, cost_center_id][subclass] = amount
    subclasses = sorted(
        {subclass for amounts in spend.values() for subclass in amounts}
    )
    totals = {key: sum(amounts.values()) for key, amounts in spend.items()}
    profiles = {
        key: [float(amounts.get(subclass, 0) / totals[key]) for subclass in subclasses]
        for key, amounts in spend.items()
    }

    dataset = LedgerDataset(spark, data_dir)
    clustered_df = peers.cluster_cost_centers(
        dataset.lines, dataset.accounts, str(tmp_path)
    )
    rows_by_key = {
        (row.entity_id, row.cost_center_id): row for row in clustered_df.collect()
    }
    assert {key: row.spend_usd for key, row in rows_by_key.items()} == totals
    clusters = [
        [
            profiles[key]
            for key, row in rows_by_key.items()
            if row.cluster_id == cluster_id
        ]
        for cluster_id in range(5)
    ]
    assert (
        all(clusters)
        and spark.read.parquet(str(tmp_path / "peer_group_profiles")).count() == 5
    )
    centroids = [
        [sum(values) / len(cluster) for values in zip(*cluster)] for cluster in clusters
    ]
    for key, row in rows_by_key.items():
        distances = [math.dist(profiles[key], centroid) for centroid in centroids]
        assert row.distance == pytest.approx(distances[row.cluster_id], abs=1e-6)
        assert row.distance <= min(distances) + 1e-6


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, distinct):
    shares = [[0.0, 1.0]] * 200 + [
        [step / 1000, 1 - step / 1000] for step in range(1, distinct)
    ]
    clustered_df = peers.assign_clusters(
        spark.createDataFrame([(s,) for s in shares], "shares array<double>")
    )
    assert sorted({row.cluster_id for row in clustered_df.collect()}) == list(
        range(distinct)
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(peers, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(peers, "MAX_STARTS", 1)
    profiles_df = spark.createDataFrame(
        [([step / 100, 1 - step / 100],) for step in range(100)], "shares array<double>"
    )
    with pytest.raises(ConvergenceError):
        peers.assign_clusters(profiles_df)


def test_injected_anomalies_rank_highest_with_correct_reason(
    spark, tmp_path, as_if_large
):
    rng, journal = random.Random(8), []
    for i in range(400):
        debit_account, credit_account, description = rng.choice(
            [(t.RENT, t.SUPPLIERS, "Rent bill"), (t.BANK, t.SALES, "Till close")]
        )
        journal += t.make_entry(
            f"USUAL-{i}",
            debit_account,
            credit_account,
            round(rng.uniform(400, 600), 2),
            description=description,
        )
    journal += [
        *t.make_entry("ACCOUNTS", t.RENT, t.CAPITAL, 500.0, description="Rent bill"),
        *t.make_entry("AMOUNT", t.RENT, t.SUPPLIERS, 50_000.0, description="Rent bill"),
        *t.make_entry(
            "TIMING",
            t.RENT,
            t.SUPPLIERS,
            500.0,
            description="Rent bill",
            entry_timestamp="2025-04-20 03:00:00",
        ),
        *t.make_entry(
            "WORDING",
            t.RENT,
            t.SUPPLIERS,
            500.0,
            description="Rent bill, plug as asked",
        ),
        t.line("LATER LINE", 1, t.RENT, 500.0, description="Rent bill"),
        t.line(
            "LATER LINE",
            2,
            t.SUPPLIERS,
            -500.0,
            description="Rent bill " * 500 + "hush",
        ),
    ]
    scores_df = queries.entry_anomaly_scores(
        spark, t.write_raw_tables(tmp_path, journal_lines=journal)
    )
    top_entries = {
        row.entry_id: row for row in scores_df.filter("review_rank <= 5").collect()
    }
    expected = {
        component.upper(): component.upper() for component in anomalies.SCORE_COMPONENTS
    } | {"LATER LINE": "WORDING"}
    assert {
        entry_id: row.main_reason for entry_id, row in top_entries.items()
    } == expected
    assert (
        top_entries["WORDING"].wording_score > top_entries["LATER LINE"].wording_score
    )


def test_every_entry_is_ranked_once_by_finite_score(spark, awkward_dir):
    ranked_rows = to_sorted_rows(
        queries.entry_anomaly_scores(spark, awkward_dir),
        "review_rank",
        "entry_id",
        "anomaly_score",
    )
    assert sorted((entry_id,) for _, entry_id, _ in ranked_rows) == select(
        awkward_dir, "SELECT DISTINCT entry_id FROM lines"
    )
    assert [rank for rank, *_ in ranked_rows] == list(range(1, len(ranked_rows) + 1))
    scores = [score for *_, score in ranked_rows]
    assert scores == sorted(scores, reverse=True) and all(map(math.isfinite, scores))


@pytest.mark.parametrize("wording_is_kept", [True, False])
def test_receipt_matching_recovers_masked_invoice_references(books, wording_is_kept):
    lines_df = materialize(books.lines)
    receivable_codes = [
        code
        for (code,) in to_sorted_rows(
            books.accounts.filter("subclass = 'RECEIVABLES'"), "account_code"
        )
    ]
    is_receipt = (F.col("entry_type") == "CREDIT") & F.col("account_code").isin(
        receivable_codes
    )
    is_masked = (
        is_receipt
        & extract_first_document_ref("description").isNotNull()
        & (F.xxhash64("entry_id") % 4 == 0)
    )
    ground_truth = dict(
        to_sorted_rows(
            lines_df.filter(is_masked).select(
                "entry_id", extract_first_document_ref("description")
            )
        )
    )
    masked_description = (
        F.regexp_replace("description", "(?is)ref:.*", "")
        if wording_is_kept
        else F.lit(None)
    )
    masked_df = lines_df.withColumn(
        "description",
        F.when(is_masked, masked_description).otherwise(F.col("description")),
    )
    matches = to_sorted_rows(
        receipts.propose_matches(masked_df, books.accounts),
        "receipt_entry_id",
        "invoice_document",
    )
    correct_flags = [
        ground_truth[entry_id] == invoice
        for entry_id, invoice in matches
        if entry_id in ground_truth and invoice
    ]
    assert sum(correct_flags) >= 0.98 * len(correct_flags)
    assert sum(correct_flags) >= (0.9 if wording_is_kept else 0.8) * len(ground_truth)


def on(day: int) -> str:
    return (date(2025, 1, 1) + timedelta(day)).isoformat()


def make_invoice(number: int, customer: str, amount: float) -> dict:
    details = {
        "document_reference": f"DOC-1-{number}",
        "description": f"Billed / {customer} ref: DOC-1-{number}",
    }
    return t.line(
        f"I{number}", 1, t.CUSTOMERS, amount, entry_date=on(number), **details
    )


def make_receipt(
    entry_id: str, day: int, description: str | None, amount: float
) -> dict:
    return t.line(
        entry_id, 1, t.CUSTOMERS, -amount, entry_date=on(day), description=description
    )


def test_receipt_matching_applies_each_method(spark, tmp_path, as_if_large):
    journal = [
        *(
            make_invoice(1, "Ash", 100.0),
            make_invoice(2, "Birch", 100.0),
            make_invoice(3, "Cedar", 40.0),
            make_invoice(4, "Cedar", 25.0),
        ),
        *(
            make_invoice(5, "Elm", 90.0),
            make_receipt("CITING", 6, "ref: DOC-1-5", 13.0),
            make_invoice(50, "Fir", 11.0),
        ),
        make_receipt("NAMED", 10, "Money in / ASH", 100.0),
        make_receipt("BLANK", 11, None, 77.0),
        make_receipt("SPLIT", 12, "Money in / Cedar - thanks", 70.0),
        make_receipt("EARLY", 13, "Money in / Fir", 11.0),
        make_receipt("STRANGER", 14, "Money in / Oak", 100.0),
    ]
    matches_df = queries.unreferenced_receipt_matching(
        spark, t.write_raw_tables(tmp_path, journal_lines=journal)
    )
    assert to_sorted_rows(
        matches_df, "receipt_entry_id", "invoice_document", "applied_local", "method"
    ) == [
        ("BLANK", "DOC-1-5", 77, "AMOUNT"),
        ("EARLY", None, 11, "UNMATCHED"),
        ("NAMED", "DOC-1-1", 100, "CUSTOMER_AND_AMOUNT"),
        ("SPLIT", "DOC-1-3", 40, "CUSTOMER"),
        ("SPLIT", "DOC-1-4", 25, "CUSTOMER"),
        ("SPLIT", None, 5, "UNMATCHED"),
        ("STRANGER", None, 100, "UNMATCHED"),
    ]


def test_rejected_match_leaves_invoice_and_receipt_available(spark, tmp_path):
    journal = [
        *(
            make_receipt("ADVANCE", 1, "In / Fir", 500.0),
            make_invoice(5, "Fir", 300.0),
            make_receipt("PART", 9, "In / Fir", 120.0),
        ),
        *(make_invoice(10, "Ash", 100.0), make_invoice(11, "Birch", 100.0)),
        *(
            make_receipt("NAMELESS", 12, None, 100.0),
            make_receipt("BIRCH", 13, "In / Birch", 100.0),
        ),
        *(
            make_invoice(20, "Elm", 70.0),
            make_receipt("STRANGER", 21, "In / Oak", 70.0),
            make_receipt("AFTER", 22, None, 70.0),
        ),
    ]
    matches_df = queries.unreferenced_receipt_matching(
        spark, t.write_raw_tables(tmp_path, journal_lines=journal)
    )
    assert to_sorted_rows(
        matches_df, "receipt_entry_id", "invoice_document", "applied_local", "method"
    ) == [
        ("ADVANCE", None, 500, "UNMATCHED"),
        ("AFTER", "DOC-1-20", 70, "AMOUNT"),
        ("BIRCH", "DOC-1-11", 100, "CUSTOMER_AND_AMOUNT"),
        ("NAMELESS", "DOC-1-10", 100, "AMOUNT"),
        ("PART", "DOC-1-5", 120, "CUSTOMER"),
        ("STRANGER", None, 70, "UNMATCHED"),
    ]


def test_receipt_matching_preserves_totals_and_never_overpays_invoices(
    spark, awkward_dir
):
    dataset = LedgerDataset(spark, awkward_dir)
    masked_description = F.when(
        F.col("entry_type") == "CREDIT", F.substring_index("description", "ref:", 1)
    )
    lines_df = dataset.lines.withColumn(
        "description", masked_description.otherwise(F.col("description"))
    )
    items_df = receipts.get_open_items(lines_df, dataset.accounts)
    matches_df = materialize(receipts.propose_matches(lines_df, dataset.accounts))
    receipt_totals_df = matches_df.groupBy(
        "receipt_entry_id", "receipt_line_number"
    ).sum("applied_local")
    assert to_sorted_rows(receipt_totals_df) == to_sorted_rows(
        items_df.filter("is_fund"), "item_id", "line_number", "amount"
    )
    key_cols = ("entity_id", "currency_code", "account_code")
    open_balances = {
        row[:-1]: row[-1]
        for row in to_sorted_rows(
            items_df.filter("NOT is_fund"), *key_cols, "item_id", "amount"
        )
    }
    applied_totals = to_sorted_rows(
        matches_df.filter("method != 'UNMATCHED'")
        .groupBy(*key_cols, "invoice_document")
        .sum("applied_local")
    )
    assert applied_totals and all(
        row[-1] <= open_balances[row[:-1]] for row in applied_totals
    )
