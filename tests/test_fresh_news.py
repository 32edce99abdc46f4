"""Which sightings the news stream sends on, and how much work it does for each.

All polls, the corrupted ones too, are made up for the tests.
"""

import json
import re
from unittest.mock import Mock, patch

import pandas as pd
import pytest
from pyspark.sql import GroupedData

from tests.builders import at, write_table
from tests.compare import assert_same_rows, collect_sorted_rows
from tickertone.plans.workspace import Workspace
from tickertone.settings import DEFAULT_SETTINGS
from tickertone.streaming.fresh_news import start_news_deduplication
from tickertone.streaming.runner import StreamRun, finish


@pytest.fixture
def deliver(spark, empty_dir, tmp_path, configure):
    """Stores polls and resumes the stream. Returns the rows sent on and the finished query."""
    configure("spark.sql.shuffle.partitions", 2)

    def resume(*polls):
        write_table(empty_dir, "news_polls", polls)
        stream = Workspace(spark, empty_dir, DEFAULT_SETTINGS).table_stream(
            "news_polls"
        )
        sent = []
        sinks = [lambda rows, _: sent.extend(collect_sorted_rows(rows))]
        finish(
            query := start_news_deduplication(
                stream, sinks, StreamRun(str(tmp_path / "checkpoint"))
            )
        )
        return sent, query

    return resume


@pytest.mark.parametrize("batch_rows", [2, 10_000])
def test_null_empty_and_repeated_rows(deliver, configure, batch_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    text = 'café "up"\n\\ \U0001f4c8\x00'
    listed = json.dumps(
        [{"id": "a", "title": text}, {"id": "a"}, {"title": "a"}, {}, {"id": ""}]
    )
    sent, _ = deliver(
        (9, "B", at("10:05"), '[{"id": "a"}, {"id": null, "title": "a"}, null, 7]'),
        (1, "A", at("10:00"), listed),
        (1, "A", at("10:00"), listed),
        (2, None, at("10:01"), '[{"title": "a"}]'),
        (3, None, at("10:01"), '[{"title": "a"}]'),
        (4, "", at("10:01"), '[{"title": "a", "summary": null}]'),
        (5, "A", at("10:02"), None),
        (6, "A", at("10:02"), ""),
        (7, "A", at("10:02"), "[]"),
        (8, "A", at("10:02"), '[{"id": "cut of'),
    )
    expected = [
        (1, 0, "A", at("10:00"), text),
        (1, 2, "A", at("10:00"), "a"),
        (1, 3, "A", at("10:00"), ""),
        (2, 0, None, at("10:01"), "a"),
        (4, 0, "", at("10:01"), "a"),
        (9, 1, "B", at("10:05"), "a"),
    ]
    assert_same_rows(sent, [(*row, "", "unknown", "") for row in expected])
    assert deliver((10, "A", at("10:06"), "[]"))[0] == []
    assert deliver((11, "A", at("10:07"), listed))[0] == []


def test_column_labels_are_not_built_again_for_each_article(deliver):
    apply = GroupedData.applyInPandasWithState
    with patch.object(
        GroupedData, apply.__name__, autospec=True, side_effect=apply
    ) as applied:
        deliver()
    remember = applied.call_args.args[1]
    text = json.dumps({"seq": 1, "pos": 0, "polled_at": 5, "last_seen": 5})

    def first_seen(article):
        parts = [pd.DataFrame({"article": [article], "json": [text]})]
        return next(remember((article,), parts, Mock(exists=False, hasTimedOut=False)))

    one, other = first_seen("a"), first_seen("b")
    assert list(one["json"]) == list(other["json"]) == [text]
    assert one.columns.is_(other.columns)


def test_a_sighting_carries_only_what_is_judged_or_published(deliver):
    _, query = deliver((1, "A", at("10:00"), '[{"id": "a"}]'))
    after_condensing, _ = query._jsq.explainInternal(False).split("MapInArrow")
    carried = set(re.findall(r"StructField\((\w+)", after_condensing))
    judged = {"polled_at", "seq", "pos", "last_seen"}
    assert carried - {"spells"} == judged | {
        "ticker",
        "headline",
        "summary",
        "publisher",
        "link",
    }
