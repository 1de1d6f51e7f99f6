from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import DateType

import tillroll
from tests.support import get_physical_plan, rows_of, table


def test_add_missing_columns_adds_each_once_and_preserves_existing(spark):
    df = table(spark, [("x",), (None,)], "Shop string")
    result_df = tillroll.add_missing_columns(
        df, ["SHOP", "city", "CITY"], "unknown", "string"
    )
    assert result_df.columns == ["Shop", "city"]
    assert rows_of(result_df) == [(None, "unknown"), ("x", "unknown")]
    assert (
        tillroll.add_missing_columns(result_df, ["shop", "city"], "other") is result_df
    )


def test_cast_columns_casts_strings_to_dates(spark):
    df = table(spark, [("2018-09-30",), ("2018-09-31",)], "day string")
    typed_df = tillroll.cast_columns(df, ["day"], DateType())
    assert rows_of(typed_df) == [(None,), (date(2018, 9, 30),)]


def test_cast_columns_applies_default_only_to_missing_columns(spark):
    rows = [("1", 2.9), (None, 1e30), ("oops", None)]
    df = table(spark, rows, "`Items.No` string, weight double")
    typed_df = tillroll.cast_columns(df, ["items.no", "weight", "fee"], "int", 0)
    assert typed_df.dtypes == [("Items.No", "int"), ("weight", "int"), ("fee", "int")]
    assert rows_of(typed_df) == [(None, None, 0), (None, None, 0), (1, 2, 0)]
    assert "Exchange" not in get_physical_plan(typed_df)


def test_fill_nulls_fills_only_columns_of_matching_type(spark):
    df = table(spark, [(None,) * 4], "a int, b decimal(19,4), c string, d date")
    assert rows_of(tillroll.fill_nulls(df, 0)) == [(0, 0, None, None)]
    assert rows_of(tillroll.fill_nulls(df, 0, ["b", "c"])) == [(None, 0, None, None)]
    assert rows_of(tillroll.fill_nulls(df, "?")) == [(None, None, "?", None)]
    assert tillroll.fill_nulls(df, None) is df


def test_rename_columns_moves_renamed_columns_last_and_supports_swaps(spark):
    df = table(spark, [(1, 2, 3)], "a int, b int, c int")
    renamed_df = tillroll.rename_columns(df, {"B": "a", "a": "b"})
    assert renamed_df.first().asDict() == {"c": 3, "a": 2, "b": 1}
    assert renamed_df.columns == ["c", "a", "b"]


def test_rename_and_fill_adds_fills_and_renames(spark):
    df = table(spark, [(None, None)], "size int, address int")
    mapping = {"fee": "delivery_fee", "size": "items"}
    mapped_df = tillroll.rename_and_fill(df, mapping, 0, tillroll.MONEY)
    assert mapped_df.columns == ["address", "delivery_fee", "items"]
    assert [data_type for _, data_type in mapped_df.dtypes] == [
        "int",
        "decimal(19,4)",
        "int",
    ]
    assert rows_of(mapped_df) == [(0, Decimal(0), 0)]
    assert rows_of(tillroll.rename_and_fill(df, mapping, 0, fill_only=["size"])) == [
        (None, 0, 0)
    ]
    assert rows_of(tillroll.rename_and_fill(df, {"size": "items"})) == [(None, None)]
    with pytest.raises(AnalysisException):
        tillroll.rename_and_fill(df, mapping, 0, add_absent=False)
