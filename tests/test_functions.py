import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyweave.functions import dates, money, text
from tests.support import settings


def evaluate(spark, schema: str, rows: list[tuple], expression) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def to_decimal_rows(*rows: tuple[str, ...]) -> list[tuple[Decimal, ...]]:
    return [tuple(map(Decimal, row)) for row in rows]


def round_to_scale(value: Fraction, scale: int = 2) -> Decimal:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


def test_to_cents_rounds_half_away_from_zero_and_returns_null_for_overflow_or_nan(
    spark,
):
    amounts = [1.005, -1.005, 0.125, 0.004, 1e16, float("nan"), None]
    actual = evaluate(
        spark, "x double", [(x,) for x in amounts], money.to_cents(F.col("x"))
    )
    assert actual == [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("0.13"),
        0,
        None,
        None,
        None,
    ]


def test_currency_conversions_match_exact_arithmetic(spark):
    rng = random.Random(1)
    rows = [
        (
            Decimal(rng.randrange(-(10**12), 10**12)).scaleb(-2),
            Decimal(rng.randrange(10**5, 3 * 10**10)).scaleb(-10),
        )
        for _ in range(500)
    ] + to_decimal_rows(("0.01", "2"), ("-0.05", "0.5"), ("0.01", "0.4999999999"))
    input_rows = [(amount, float(rate)) for amount, rate in rows]
    schema = "amount decimal(18,2), rate double"
    amount = F.col("amount")
    rate = F.col("rate")
    products = [round_to_scale(Fraction(a) * Fraction(r)) for a, r in rows]
    quotients = [round_to_scale(Fraction(a) / Fraction(r)) for a, r in rows]
    assert (
        evaluate(spark, schema, input_rows, money.from_usd(amount, rate)) == quotients
    )
    assert evaluate(spark, schema, input_rows, money.to_usd(amount, rate)) == products
    assert (
        evaluate(
            spark,
            schema,
            input_rows,
            money.total_to_usd(amount.cast(money.TOTAL_TYPE), rate),
        )
        == products
    )


def test_percentage_avoids_double_rounding(spark):
    rows = to_decimal_rows(
        ("124999999.99", "100000000000.00"), ("-1.25", "1000"), ("1", "0")
    )
    percentage = money.percentage(F.col("part"), F.col("whole"), 2)
    actual = evaluate(
        spark, "part decimal(28,2), whole decimal(28,2)", rows, percentage
    )
    assert actual == [Decimal("0.12"), Decimal("-0.13"), None]


def test_parse_date_accepts_only_valid_dates_in_strict_iso_format(spark):
    invalid = [
        "2025-02-29",
        "2025-1-05",
        "2025-01-05\n",
        " 2025-01-05",
        "0000-01-01",
        "2025-01-05 10",
        "",
        None,
    ]
    actual = evaluate(
        spark,
        "x string",
        [(x,) for x in ["2024-02-29", *invalid]],
        dates.parse_date(F.col("x")),
    )
    assert actual == [date(2024, 2, 29)] + [None] * len(invalid)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_timestamps_use_utc_regardless_of_session_time_zone(spark, zone):
    rows = [("2025-03-09 02:30:00",), ("1969-12-31 23:59:59",)]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamp = dates.parse_timestamp(F.col("x"))
        parts = F.struct(
            *(
                fn(timestamp)
                for fn in (
                    F.unix_seconds,
                    dates.utc_text,
                    dates.utc_date,
                    dates.utc_hour,
                )
            )
        )
        actual = [tuple(row) for row in evaluate(spark, "x string", rows, parts)]
    assert actual == [
        (1741487400, rows[0][0], date(2025, 3, 9), 2),
        (-1, rows[1][0], date(1969, 12, 31), 23),
    ]


def test_zero_pad_does_not_truncate(spark):
    assert evaluate(
        spark, "x long", [(7,), (123456789,)], text.zero_pad(F.col("x"), 8)
    ) == ["00000007", "123456789"]


def test_tokenization_excludes_document_references(spark):
    actual = evaluate(
        spark, "x string", [("Café-Bill 名 ref: DOC-1-2",)], text.words(F.col("x"))
    )
    assert actual == [["café", "bill", "名", "ref"]]
