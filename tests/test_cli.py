"""End-to-end CLI tests, from input files to result tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedloom.cli import main
from feedloom.plans.catalog import QUERIES
from tests.support import NOON, order_message, sensor_message


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a command runner that expands ``~`` to ``tmp_path`` and returns captured stdout."""

    def run_command(command: str) -> str:
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def write_lines(folder: Path, *lines: str) -> None:
    folder.mkdir()
    (folder / "1.txt").write_text("\n".join(lines))


@pytest.mark.parametrize(
    ("channel", "message", "command", "table"),
    [
        (
            "sensor-network",
            sensor_message,
            "sensor-averages --checkpoint",
            "sensor_averages",
        ),
        (
            "market-orders",
            order_message,
            "order-aggregates --checkpoint",
            "market_order_agg",
        ),
        ("market-orders", order_message, "service --folder", "market_order_agg"),
    ],
)
def test_text_feed_is_aggregated_into_window_table(
    run, tmp_path, channel, message, command, table
):
    write_lines(tmp_path / "feed", message("closed", NOON), message("open", NOON + 600))
    source_args = f"~/feed --text-of {channel} --notices ~/notices"
    run(
        f"land-feed {source_args} --topics ~/topics --checkpoint ~/state --until-drained"
    )
    run(f"{command} ~/state --topics ~/topics --tables ~/tables --until-drained")
    run(f"compact-table ~/tables {table}")
    output = run(f"read-table ~/tables {table}")
    assert (output.count("closed"), output.count("open")) == (1, 0)


def test_line_means(run, tmp_path):
    write_lines(
        tmp_path / "lines", f'{{"sensor_id":"a","timestamp":{NOON},"temperature":21.5}}'
    )
    run("line-means ~/lines --tables ~/tables --checkpoint ~/state --until-drained")
    assert "21.5" in run("read-table ~/tables sensor_line_means")


def test_publish_and_replay(run, tmp_path):
    write_lines(tmp_path / "prices", "header", "2024-11-01,1.25,2.5")
    run(
        "publish-prices ~/prices --topics ~/t --quarantine ~/q --pin MSFT=3 --partition-count 4"
    )
    output = run("replay-prices --topics ~/t --partitions 3")
    assert "MSFT" in output and "AAPL" not in output


def test_preview(run, tmp_path):
    write_lines(tmp_path / "files", "name;size", "first;1", "second;2.5")
    output = run("preview ~/files --rows 1")
    assert "size: double" in output and "first" in output and "second" not in output


def test_query_writes_result_to_output_path(run, tmp_path, awkward_dir):
    run(f"query watermark_delay_tradeoff {awkward_dir} --output ~/result")
    assert len(pq.read_table(tmp_path / "result")) == 6


def test_lists_queries_and_table_definitions(run):
    assert [line.split()[0] for line in run("list-queries").splitlines()] == sorted(
        QUERIES
    )
    assert "results.market_order_agg" in run("table-definitions results")
