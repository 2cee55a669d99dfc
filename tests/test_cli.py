"""End-to-end tests that invoke each CLI command as a scheduler would."""

import shlex

import pytest

from smeltery import cli, commands
from smeltery.catalog import discover_queries
from smeltery.plans.admissions.sql import FACT_ADMISSION_MERGE
from smeltery.plans.customers.sql import (
    CUSTOMER_CHANGE_FEED,
    DIM_CUSTOMER_HISTORY_REPAIR,
)
from smeltery.plans.sales.sql import GOLD_DAILY_SALES, SALES_QUALITY_LAYERS
from smeltery.sources.datasets import load
from smeltery.streaming.sql import STREAM_SALES_EXPECTATIONS
from tests.support import assert_rows, assert_same_table, rows, run_sql, utc


@pytest.fixture
def data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def run(spark, data, tmp_path):
    """Return a CLI runner that expands ``{data}`` to the input directory and ``{out}`` to an empty directory."""
    return lambda command: cli.main(
        [arg.format(data=data, out=tmp_path) for arg in shlex.split(command)]
    )


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: cli.read_table(spark, f"{tmp_path}/{name}")


def test_list_queries_prints_all_queries_with_descriptions(capsys):
    cli.main(["list-queries"])
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(summaries) == set(discover_queries()) and all(
        summary.endswith(".") for summary in summaries.values()
    )


@pytest.mark.parametrize(
    "line", ["", "merge-customers --target x", "query --name nonsense --data-dir x"]
)
def test_invalid_arguments_exit_with_error(run, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code


def test_query(run, written, data):
    run("query --name gold_daily_sales --data-dir {data} --output {out}/result")
    assert_same_table(written("result").toArrow(), run_sql(data, GOLD_DAILY_SALES))


@pytest.mark.parametrize(
    ("flag", "other_flag"), [("", "--incremental"), ("--incremental", "")]
)
def test_sales_layers_rejects_refresh_mode_change(
    run, written, tmp_path, flag, other_flag
):
    for folder, line in {
        "orders": "1,1,1,3,2026-01-05",
        "customers": "1,Ana,Faro",
        "products": "1,Pen,home,2",
    }.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "1.csv").write_text(f"header\n{line}\n")
    run("sales-layers --landing {out} --root {out}/layers " + flag)
    with pytest.raises(ValueError, match="is kept by"):
        run("sales-layers --landing {out} --root {out}/layers " + other_flag)
    assert_rows(written("layers/gold/daily_sales").drop("date"), [(2026, 1, 6)])


def test_layers_read_and_write_catalog_tables(spark, run, data):
    spark.sql("CREATE DATABASE raw")
    for name in ("orders", "customers", "products"):
        load(spark, data, f"shop_{name}").write.saveAsTable(f"raw.{name}")
    run(
        "quality-layers --orders raw.orders --customers raw.customers --products raw.products --root {out}"
    )
    run(
        "name-table --source {out}/gold_sales --name mart.valid_sales --root {out}/named"
    )
    assert_same_table(
        spark.sql("FROM mart.valid_sales").toArrow(),
        run_sql(data, SALES_QUALITY_LAYERS),
    )
    for _ in range(2):
        run(
            "named-layers --bronze raw.orders raw.customers raw.products --silver mart.s --gold mart.g --root {out}"
        )
        assert_same_table(
            spark.sql("FROM mart.g").toArrow(), run_sql(data, GOLD_DAILY_SALES)
        )


def test_csv_schema_inference_and_evolution(run, written, tmp_path):
    (tmp_path / "landing" / "things").mkdir(parents=True)
    (tmp_path / "landing" / "things" / "1.csv").write_text("qty,price\n2,0.5\n")
    run("load-csv --landing {out}/landing --root {out}/inferred")
    run(
        "evolve-csv --folder {out}/landing --target {out}/evolved --columns 'quantity int' --renames qty=quantity"
    )
    assert_rows(written("inferred/things"), [(2, 0.5)])
    assert_rows(written("evolved"), [("1.csv", 2, "0.5")])


@pytest.mark.parametrize("mode", commands.MERGE_MODES)
def test_merge_customers(run, written, mode):
    source = (
        "{data}/customer_contacts.parquet"
        if mode == "surrogate-keys"
        else "{data}/customer_profiles.parquet"
    )
    run(
        f"merge-customers --mode {mode} --source {source} --target {{out}}/dim --run-time 2026-07-02T03:00+03:00"
    )
    start_column = "effective_date" if mode == "surrogate-keys" else "effective_from"
    assert set(rows(written("dim"), "is_current", start_column)) == {
        (True, utc("2026-07-02"))
    }


def test_in_place_repair_and_optimize_preserve_rows(run, written, data, capsys):
    for _ in range(2):
        run(
            "repair-customers --source {data}/stored_dim_customer.parquet --target {out}/dim"
        )
    run("repair-customers --source {out}/dim --target {out}/dim")
    run("optimize --target {out}/dim --by customer_id effective_from")
    assert_same_table(
        written("dim").toArrow(), run_sql(data, DIM_CUSTOMER_HISTORY_REPAIR)
    )
    null_key_rows = run_sql(
        data, "SELECT * FROM stored_dim_customer WHERE customer_id IS NULL"
    )
    assert_same_table(written("dim/_null_keys").toArrow(), null_key_rows)
    assert capsys.readouterr().out.count("/dim/write=") == 3


def test_record_changes(run, written, data):
    run("record-changes --source {data}/customer_snapshots.parquet --target {out}/feed")
    assert_same_table(written("feed").toArrow(), run_sql(data, CUSTOMER_CHANGE_FEED))


def test_resume_star_is_noop_after_completed_load(run, written):
    run(
        "load-star --feed {data}/patient_feed.parquet --root {out} --starting-version 40 --run-time 2026-07-02"
    )
    run("resume-star --feed {data}/patient_feed.parquet --root {out}")
    assert set(rows(written("fact_admission"), "start_version", "event_time")) == {
        (40, utc("2026-07-02"))
    }


def test_merge_admissions(run, written, data):
    run(
        "merge-admissions --feed {data}/patient_feed.parquet --root {out} --versions-per-run 30"
    )
    assert_same_table(
        written("fact_admission").toArrow(), run_sql(data, FACT_ADMISSION_MERGE)
    )


def test_deduplicated_events_can_be_published(spark, run, written, data, tmp_path):
    load(spark, data, "topic_messages").write.parquet(f"{tmp_path}/inbox")
    run("stream --job event-dedup --folder {out}/inbox --root {out}/silver")
    run("publish --source {out}/silver --target {out}/topic --batch 0 --partitions 2")
    partition_counts = rows(written("topic"), "partition")
    assert (
        set(partition_counts) == {(0,), (1,)}
        and partition_counts.total() == written("silver").count()
    )


def test_ingest_clicks_after_repeated_export(spark, run, written, data, capsys):
    for _ in range(2):
        run(
            "export-clicks --source {data}/clickstream_events.parquet --target {out}/export"
        )
    export_dir = capsys.readouterr().out.splitlines()[-1]
    run(f"ingest-clicks --folder {shlex.quote(export_dir)} --root {{out}}")
    assert rows(written("click_events").drop("file_name")) == rows(
        load(spark, data, "clickstream_events")
    )


def test_route_orders(spark, run, written, data, tmp_path):
    load(spark, data, "shop_orders").write.parquet(f"{tmp_path}/inbox")
    dimension_args = "--customers {data}/shop_customers.parquet --products {data}/shop_products.parquet"
    run("route-orders --folder {out}/inbox --root {out} " + dimension_args)
    assert_same_table(
        written("daily_routes").toArrow(), run_sql(data, STREAM_SALES_EXPECTATIONS)
    )
