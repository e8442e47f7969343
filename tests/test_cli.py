"""End-to-end tests that invoke each CLI command as a scheduler would."""

import pytest

from tests.support import assert_same_rows, body, run_sql, store_objects, tick
from ticklake.cli import build_parser, main, options
from ticklake.jobs import validation
from ticklake.plans.catalog import defining_sql
from ticklake.sources import files
from ticklake.sources.tables import read_table
from ticklake.sources.topics import KafkaTopic


@pytest.fixture
def run(spark, lake, topic, awkward_dir, tmp_path):
    """Return a CLI runner that fills in the {lake}, {topic}, {data} and {tmp} placeholders."""
    placeholders = {
        "lake": f"--root {lake.root}",
        "topic": f"--topic-folder {topic.path}",
    }
    return lambda command: main(
        command.format(data=awkward_dir, tmp=tmp_path, **placeholders).split()
    )


@pytest.fixture
def expected(awkward_dir):
    return lambda name: run_sql(defining_sql()[name], awkward_dir)


def test_publisher_and_poll_publish_expected_message_counts(
    spark, topic, run, expected, awkward_dir, tmp_path
):
    read_table(spark, awkward_dir, "minute_bars").write.parquet(str(tmp_path / "bars"))
    run(
        "publisher --bars {tmp}/bars --watchlist {data}/watchlist.parquet {topic} {lake} --drain"
    )
    n_streamed = expected("quote_publish_stream").num_rows
    assert topic.read(spark).count() == n_streamed

    n_polled = expected("watchlist_audit")["status"].to_pylist().count("published")
    run("poll --bars {tmp}/bars --watchlist {data}/watchlist.parquet {topic}")
    assert topic.read(spark).count() == n_streamed + n_polled


def test_silver_commands_preserve_extra_fields(spark, lake, run, capsys):
    store_objects(lake, {"bronze/AAA/1.json": body(tick(), venue="WEST")})
    run("daily-refresh {lake} --open-schema")
    store_objects(lake, {"bronze/AAA/2.json": body(tick(), quote={"bid": 9.75})})
    run("refresh-symbols {lake} --symbols AAA")
    for command in (
        "lookup {lake} AAA",
        "show silver {lake}",
        "describe-silver {lake}",
    ):
        run(command)
        output = capsys.readouterr().out
        assert ("WEST" in output and "9.75" in output) or "bid: double" in output


def test_backtest_persists_holdings(spark, run, expected, tmp_path):
    input_args = (
        "--bars {data}/daily_bars.parquet --actions {data}/corporate_actions.parquet"
    )
    run(f"backtest-momentum {{lake}} {input_args} --output {{tmp}}/equity")
    run("show holdings {lake} --output {tmp}/held")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "equity")), expected("momentum_backtest")
    )
    assert spark.read.parquet(str(tmp_path / "held")).take(1)


def test_bars_as_of_returns_point_in_time_snapshot(spark, run, awkward_dir, tmp_path):
    run("merge-bars {lake} --bars {data}/daily_bars.parquet")
    run("bars-as-of {lake} 2024-12-01T23:00 --output {tmp}/known")
    as_of_sql = """
        SELECT symbol, bar_date, close FROM daily_bars WHERE fetched_at <= '2024-12-01 23:00:00Z'
        QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC) = 1
    """
    actual_df = spark.read.parquet(str(tmp_path / "known")).select(
        "symbol", "bar_date", "close"
    )
    assert_same_rows(actual_df, run_sql(as_of_sql, awkward_dir))


def test_models_and_errors_are_persisted_to_lake(spark, lake, run):
    run("import-ticks {lake} --ticks {data}/bronze_ticks.parquet")
    run("rank-anomalies {lake}")
    for command in ("forecast-ranges", "classify-moves"):
        run(command + " {lake} --bars {data}/daily_bars.parquet --before 2025-03-01")
    expected_artifacts = ["large_move_errors", "range", "range_errors", "tick_profiles"]
    assert files.list_names(spark, lake.path("models")) == expected_artifacts


def test_input_tables_can_be_directories(spark, run, expected, awkward_dir, tmp_path):
    messages_df = read_table(spark, awkward_dir, "tick_messages")
    messages_df.repartition(3).write.parquet(str(tmp_path / "tick_messages.parquet"))
    run("query stream_topic_health --data {tmp} --output {tmp}/health")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "health")), expected("stream_topic_health")
    )


def test_named_query_prints_first_rows(run, capsys):
    run("query layer_row_counts --data {data} --rows 2")
    output = capsys.readouterr().out
    assert "silver" in output and "gold_summary" not in output


def test_reads_arguments_from_file(tmp_path):
    args_file = tmp_path / "production.args"
    args_file.write_text(
        "--root=s3a://quotes\n--servers=broker:9092\n--kafka-option=a=b=c\n"
    )
    args = build_parser().parse_args(["archiver", f"@{args_file}", "--topic", "ticks"])
    assert args.lake.silver == "s3a://quotes/silver"
    assert options.topic(args) == KafkaTopic(
        "ticks", "broker:9092", options={"a": "b=c"}
    )
    assert options.get_trigger_interval(args) == "5 minutes"


@pytest.mark.parametrize(
    "line", ["rebuild-gold", "refresh-symbols --root r", "query x --data d"]
)
def test_rejects_missing_or_invalid_arguments(line):
    with pytest.raises(SystemExit):
        build_parser().parse_args(line.split())
