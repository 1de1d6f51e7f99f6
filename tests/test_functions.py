from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import rows_of, table
from tillroll.functions import dates, measures
from tillroll.functions.numerals import parse_order_id, parse_decimal, parse_integer
from tillroll.operators.periods import add_period_start

# Synthetic inputs, many intentionally malformed, mapped to the expected (decimal, integer).
NUMERIC_PARSE_CASES = {
    "12.7": ("12.7", 12),
    "-12.7": ("-12.7", -12),
    " \t+007 \r\n": ("7", 7),
    "5.": ("5", 5),
    "-.5": ("-0.5", 0),
    "0.00005": ("0.0001", 0),
    "-0.00005": ("-0.0001", 0),
    "0.0000499999999999999999999999999999999999999999": ("0", 0),
    "1.5E+2": ("150", None),
    "5e-5": ("0.0001", None),
    "1e-999999999": ("0", None),
    "0e999": ("0", None),
    "1e999999999": (None, None),
    "2147483647.9": ("2147483647.9", 2147483647),
    "2147483648": ("2147483648", None),
    "0" * 60 + "1": ("1", 1),
    "999999999999999.9999": ("999999999999999.9999", None),
    "999999999999999.99995": (None, None),
    **dict.fromkeys(
        [
            "",
            " ",
            ".",
            "-",
            "1 2",
            "12,50",
            "NaN",
            "Infinity",
            "1d",
            "1e",
            "$1",
            "3 kg",
            None,
        ],
        (None, None),
    ),
    **dict.fromkeys(["\u0661\u0662", "\u00a07", "7\u2028", "\x017"], (None, None)),
}


def evaluate(spark, inputs, *expressions):
    df = table(spark, [(value,) for value in inputs], "cell string").select(
        "cell", *expressions
    )
    return {value: tuple(results) for value, *results in rows_of(df)}


def test_numeric_strings_are_parsed_leniently(spark):
    parsed = evaluate(
        spark, NUMERIC_PARSE_CASES, parse_decimal("cell"), parse_integer("cell")
    )
    assert parsed == {
        text: (amount and Decimal(amount), integer)
        for text, (amount, integer) in NUMERIC_PARSE_CASES.items()
    }


def test_parse_order_id_accepts_only_integers(spark):
    expected = {
        "009": (9,),
        "12.7": (None,),
        "M-9": (None,),
        "9" * 19: (None,),
        None: (None,),
    }
    assert evaluate(spark, expected, parse_order_id("cell")) == expected


def test_parse_date_accepts_only_valid_yyyymmdd_dates(spark):
    malformed = [
        "20190230",
        "2019012",
        "201901023",
        "2019-01-02",
        " 20190102",
        "20190102\n",
        "",
    ]
    malformed += [
        "00000101",
        "19000229",
        "\u0662\u0660\u0661\u0669\u0660\u0661\u0660\u0662",
    ]
    expected = {
        "20200229": (date(2020, 2, 29), False),
        "15821010": (date(1582, 10, 10), False),
        None: (None, False),
        **dict.fromkeys(malformed, (None, True)),
    }
    parsed = evaluate(
        spark, expected, dates.parse_date("cell"), dates.is_malformed_date("cell")
    )
    assert parsed == expected


def test_period_start_is_monday_on_or_before_date(spark):
    days = [date(2018, 12, 1) + timedelta(days=n) for n in range(2600)] + [
        date.min,
        date.max,
    ]

    def format_date(day):
        return day.isoformat().replace("-", "")

    weeks_df = add_period_start(
        table(spark, [(format_date(day),) for day in days], "dt string")
    )
    assert dict(rows_of(weeks_df)) == {
        format_date(d): format_date(d - timedelta(days=d.weekday())) for d in days
    }


def test_strict_period_start_raises_on_malformed_date_even_if_column_is_pruned(spark):
    df = table(
        spark, [(1, "20190628"), (2, None), (3, "20190230")], "id int, day string"
    )
    assert add_period_start(df.filter("id < 3"), "day", strict=True).count() == 2
    with pytest.raises(Exception, match="day is not a yyyyMMdd date: 20190230"):
        add_period_start(df, "day", strict=True).select("id").collect()


def test_utc_date_and_hour_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2024, 11, 3, 0, 10, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    df = table(spark, [(ts,) for ts in timestamps], "at timestamp")
    assert rows_of(
        df.select(dates.to_utc_date("at"), dates.truncate_to_utc_hour("at"))
    ) == [(ts.date(), ts.replace(minute=0)) for ts in sorted(timestamps)]


def test_measures_handle_nulls_overflow_and_offsetting_flags(spark):
    max_amount = "999999999999999.9999"
    df = table(
        spark,
        [
            ("big", max_amount, 1, 1, 5),
            ("big", max_amount, -1, 2, None),
            ("null", None, None, 1, 6),
        ],
        "key string, amount decimal(19,4), flag int, position int, address int",
    )
    result_df = df.groupBy("key").agg(
        measures.sum_of("amount", "decimal(19,4)").alias("sum"),
        measures.mean_of("amount", "decimal(19,4)").alias("mean"),
        measures.sum_money("amount").alias("total"),
        measures.net_flag("flag").alias("flag"),
        measures.count_positive("flag").alias("positive"),
        measures.last_value("address", "position").alias("last"),
        measures.safe_divide(F.lit(1), F.sum("flag")).alias("ratio"),
    )
    assert rows_of(result_df) == [
        ("big", None, Decimal(max_amount), 2 * Decimal(max_amount), 0, 1, None, None),
        ("null", None, None, 0, None, 0, 6, None),
    ]
