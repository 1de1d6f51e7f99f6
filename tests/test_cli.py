import pytest

from tillroll.catalog import get_named_queries
from tillroll.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_cli


def test_queries_command_lists_all_queries_with_descriptions(run):
    lines = run("queries").splitlines()
    assert [line.split()[0] for line in lines] == sorted(get_named_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_command_prints_or_writes_result(spark, run, odd_dir, tmp_path):
    assert "order_revenue_sum" in run("query", "group_sum", odd_dir)
    run("query", "group_sum", odd_dir, "--output", tmp_path / "sums")
    assert spark.read.parquet(str(tmp_path / "sums")).count() > 0


def test_summary_command_prints_and_stores_result(run, store, tmp_path):
    csv_content = "customer_id,dt,order_revenue\nann,20240103,7\nbo,soon,1\n"
    (tmp_path / "orders.csv").write_text(csv_content)
    output = run("summary", tmp_path / "orders.csv", "--store", store.path)
    assert "|ann" in output and "malformed dt: 1" in output
    assert run("show", store.path).split() == ["rejected_lines", "summary"]
    assert "bo,soon,1" in run("show", store.path, "rejected_lines")


def test_deliver_merge_and_compact_commands_share_one_store(run, odd_dir, store):
    run("create", f"{odd_dir}/order_history.parquet", store.path)
    assert run("deliver", f"{odd_dir}/raw_orders.parquet", store.path) == "Applied\n"
    assert (
        run("deliver", f"{odd_dir}/raw_orders.parquet", store.path)
        == "Already applied\n"
    )
    run("merge", f"{odd_dir}/order_changes.parquet", store.path)
    assert "change_kind" in run("show", store.path, "restatements")
    assert "/summary/write=" in run("compact", store.path)


def test_repair_release_and_close_commands_produce_output(run, odd_dir, store):
    orders_path = f"{odd_dir}/order_history.parquet"
    changes_path = f"{odd_dir}/order_changes.parquet"
    assert "customer_id" in run("repair", orders_path, store.path)
    assert "revenue" in run("release", orders_path, store.path, "--min-accounts", 2)
    run("close", orders_path, changes_path, store.path, "--through", "2030-01-01")
    assert "posting_week" in run("show", store.path, "journal")
