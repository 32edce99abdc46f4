"""Tests for the CLI, settings and shared directory."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tickertone import cli
from tickertone.plans import history, streams
from tickertone.plans.scoring_sql import build_scored_news_query
from tickertone.plans.signals_sql import build_signals_query
from tickertone.plans.workspace import Workspace
from tickertone.session import (
    materialize,
    materialize_step,
    get_shared_dir,
    temporary_stages,
)
from tickertone.settings import Settings


def test_job_applies_cli_options_and_output_is_readable_downstream(
    spark, awkward_dir, tmp_path
):
    history_dir = str(tmp_path / "history")
    save_dir = str(tmp_path / "saved")
    options = [
        "--window",
        "10m",
        "--slide",
        "120 seconds",
        "--phrases",
        "--history-dir",
        history_dir,
    ]
    cli.main(["market_signals", str(awkward_dir), *options, "--save", save_dir])
    expected_sql = build_signals_query(
        "FROM market_quotes", build_scored_news_query("FROM market_news", True), 10, 2
    )
    assert_matches_sql(spark.read.parquet(save_dir), expected_sql, awkward_dir)

    settings = Settings(tables=(f"signal_history={history_dir}",))
    relabelled = history.relabel_signals(spark, awkward_dir, settings)
    assert_same_rows(relabelled.drop("score"), spark.read.parquet(save_dir))


def test_help_lists_every_job_with_its_description():
    help_text = " ".join(cli.build_parser().format_help().split())
    assert {"market_signals", "stream_market_signals", "dashboard_cards"} <= set(
        cli.jobs()
    )
    for name, job in cli.jobs().items():
        assert f"{name} {job.__doc__.splitlines()[0]}" in help_text


def test_duration_parsing():
    assert cli.duration("90s") == cli.duration("1.5 minutes") == timedelta(seconds=90)
    for text in ("5", "5 months", "5ms", "-1m"):
        with pytest.raises(ValueError):
            cli.duration(text)


def test_broker_setting_configures_all_three_topics(spark):
    workspace = Workspace(spark, "unused", Settings(broker="broker.example:9092"))
    assert workspace.source_topic("quote").read_options["subscribe"] == "market-quotes"
    assert workspace.source_topic("news").read_options["subscribe"] == "market-news"
    assert (
        workspace.target_topic("signal").write_options["topic"] == "sentiment-insights"
    )


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ("--tables quotes=somewhere", "no such input tables: quotes"),
        ("--tables somewhere", "NAME=PATH"),
        ("--window 1m --slide 5m", "slide"),
        ("--classifier here --model there:load", "choose one"),
        ("--buffer-size 0", "at least 1"),
        ("--live", "needs an output_dir"),
    ],
)
def test_rejects_invalid_options_before_running_job(capsys, options, complaint):
    with pytest.raises(SystemExit):
        cli.main(["market_signals", "unused", *options.split()])
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_broker_job_requires_broker_setting(spark):
    with pytest.raises(ValueError, match="needs the broker"):
        streams.live_broker_signals(spark, "unused")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        get_shared_dir(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_stages_removes_only_stages_created_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_stages():
        file = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert file.exists()
    assert not file.parent.exists()
    assert outer_df.count() == 3


def test_materialize_step_retains_only_its_result_until_scope_exits(spark):
    files = []

    def track_input_file(df):
        files.append(Path(urlparse(df.inputFiles()[0]).path))
        return df

    with temporary_stages():
        result = track_input_file(
            materialize_step(
                lambda: track_input_file(materialize(spark.range(3))).filter("id > 0")
            )
        )
        assert [file.exists() for file in files] == [False, True]
        assert result.count() == 2
    assert not files[1].exists()
