"""Tests that job results are unchanged when all shuffle output and cached blocks are lost mid-run."""

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.job_statements import SQL_BY_JOB
from tickertone.plans import messages, peers, signals, streams
from tickertone.settings import Settings


@pytest.mark.parametrize(
    "job",
    [signals.polls_to_signals, peers.ticker_news_groups, streams.stream_dedup_news],
)
def test_job_recovers_from_executor_loss(spark, awkward_dir, losses, job):
    assert_matches_sql(job(spark, awkward_dir), SQL_BY_JOB[job], awkward_dir)
    assert len(losses) > 2


def test_all_sinks_receive_same_signals_when_micro_batch_is_recomputed(
    spark, awkward_dir, tmp_path, losses
):
    settings = Settings(signal_topic=str(tmp_path), quiet=True)
    history = streams.stream_market_signals(spark, awkward_dir, settings)
    assert_matches_sql(history, SQL_BY_JOB[streams.stream_market_signals], awkward_dir)
    assert_same_rows(
        messages.read_signals(spark, awkward_dir, settings).drop("seq"), history
    )
