import csv
import gzip
import io
import re
from decimal import Decimal

import pytest

import tillroll
from tests.support import get_physical_plan, rows_of, settings, table
from tillroll.schema import EXPORT_COLUMNS, ORDER_COLUMNS
from tillroll.sources import csv_files, tables

# Synthetic CSV files, intentionally malformed.
FILES = {
    "plain.csv": "a,b\n1,2\n\n3\n4,5,6\na,b\n ,\n",
    "other order.csv": '\ufeffB,"c",A\r\n"x,y","say ""hi""",""\r\n\r\n,z,7',
    "header-only.csv": "a,b\n",
    "empty.csv": "",
}
EXPECTED_CELLS = [
    (None, "x,y", 'say "hi"'),
    (" ", None, None),
    ("1", "2", None),
    ("3", None, None),
    ("4", "5", None),
    ("7", None, "z"),
    ("a", "b", None),
]


def write_files(directory, files):
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def test_read_csv_parses_each_file_with_its_own_header(spark, tmp_path):
    df = tillroll.read_csv(spark, write_files(tmp_path, FILES))
    assert df.columns == ["source_file", "a", "b", "c"]
    assert rows_of(df.drop("source_file")) == EXPECTED_CELLS
    assert not re.search(
        "Exchange hashpartitioning|Arrow|Python", get_physical_plan(df)
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_read_csv_result_is_independent_of_input_splits(
    spark, tmp_path, broadcast_limit
):
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "9",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with settings(spark, small_split_conf):
        df = tillroll.read_csv(spark, write_files(tmp_path, FILES))
        assert rows_of(df.drop("source_file")) == EXPECTED_CELLS


def test_large_file_is_scanned_once_in_parallel(spark, tmp_path):
    lines = (f"{n % 7},{n}" if n % 1000 else "b,a" for n in range(200_000))
    input_dir = write_files(tmp_path / "in", {"large.csv": "\n".join(lines)})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        file_lines = csv_files.FileLines.read(spark, input_dir)
    (tmp_path / "in" / "large.csv").write_text("")

    assert file_lines.splits.count() > 20
    df = file_lines.cells(csv_files.CsvLayout(["a", "b"])).selectExpr(
        "try_cast(a AS int) AS n", "b"
    )
    assert df.filter("n % 7 = try_cast(b AS int)").distinct().count() == 199_800
    assert df.filter("b = 'b'").count() == 199


def test_read_csv_matches_stdlib_parser_on_edge_case_files(spark, odd_dir, tmp_path):
    contents = dict(
        rows_of(tables.order_files(spark, odd_dir).select("file_id", "content"))
    )
    input_dir = write_files(
        tmp_path, {f"{file_id}.csv": text for file_id, text in contents.items()}
    )
    expected = []
    for text in contents.values():
        header, *records = list(
            csv.reader(io.StringIO(text.removeprefix("\ufeff")))
        ) or [[]]
        for record in filter(None, records):
            fields = dict(zip(map(str.lower, header), record))
            expected.append(tuple(fields.get(name) or None for name in ORDER_COLUMNS))

    df = tillroll.read_csv(spark, input_dir, ORDER_COLUMNS)
    assert sorted(rows_of(df.select(*ORDER_COLUMNS)), key=repr) == sorted(
        expected, key=repr
    )


def test_values_round_trip_with_backslash_and_doubled_quote_escaping(spark, tmp_path):
    rows = [("1", 'say "hi", twice', "x"), ("2", '"', "a,b"), ("3", '",', "C:\\dir")]
    df = table(spark, rows, "a string, b string, c string")
    for name, escape in (("backslash", "\\"), ("doubled", '"')):
        df.write.csv(str(tmp_path / name), header=True, escape=escape)
    assert rows_of(
        tillroll.read_csv(spark, str(tmp_path)).drop("source_file")
    ) == sorted(rows * 2)


def test_repartitioning_lines_preserves_parsed_values(spark):
    files_df = table(
        spark, [(content,) for content in FILES.values()], "content string"
    )
    parsed_df = csv_files.parse_file_contents(
        files_df, csv_files.CsvLayout(["a", "b", "c"]), spread=True
    )
    assert rows_of(parsed_df.select("a", "b", "c")) == EXPECTED_CELLS


def test_read_csv_reads_compressed_files_and_subdirectories(spark, tmp_path):
    (tmp_path / "orders.csv.gz").write_bytes(gzip.compress(b"a,b\n1,2\n"))
    write_files(tmp_path / "monday", {"orders.CSV": "b\n3", "orders": "a\n4"})
    df = tillroll.read_csv(spark, str(tmp_path)).drop("source_file")
    assert rows_of(df) == [(None, "3"), ("1", "2"), ("4", None)]


def test_load_orders_adds_delivery_fee_and_period_start_to_standard_export(
    spark, tmp_path
):
    line = "c,1,Placed,1/2/2019,City,shop,Web,84.5,15,60,24.5,2.99,1,2.1,36,Card,-1,1,20190102"
    input_dir = write_files(
        tmp_path, {"day.csv": ",".join(EXPORT_COLUMNS) + "\n" + line}
    )
    orders_df = tillroll.load_orders(spark, input_dir).orders
    assert orders_df.columns == ["source_file", *ORDER_COLUMNS, "period_start"]
    order = orders_df.first()
    assert (order.order_revenue, order.order_size, order.order_id) == (
        Decimal("84.5"),
        15,
        "1",
    )
    assert (order.order_delivery_fee, order.period_start) == (0, "20181231")


@pytest.mark.parametrize("saved", [False, True])
def test_load_orders_handles_schema_drift_and_rejects_malformed_dates(
    spark, tmp_path, saved
):
    input_dir = write_files(
        tmp_path / "in",
        {
            "a.csv": "dt,order_size,Gift.Note\n20240103,,hello\n20240230,2,bad\n,3,\n",
            "b.csv": "dt\n20240108\n",
        },
    )
    result = tillroll.load_orders(
        spark, input_dir, save_to=str(tmp_path / "out") if saved else None
    )
    orders_df = result.orders.select(
        "period_start", "order_size", "`gift.note`", "order_type"
    )
    assert rows_of(orders_df) == [
        (None, 3, None, None),
        ("20240101", None, "hello", None),
        ("20240108", 0, None, None),
    ]
    ((source_file, header, line),) = rows_of(result.rejected)
    assert source_file.endswith("/a.csv")
    assert (header, line) == ("dt,order_size,Gift.Note", "20240230,2,bad")

    with pytest.raises(Exception, match="not a yyyyMMdd date: 20240230"):
        tillroll.load_orders(spark, input_dir, strict=True).orders.count()
