"""Tests for the lexicon scorer against hand-computed values, and for the custom model interface."""

import math
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward_tables import WHITESPACE_SEPARATORS, SAMPLE_WORDS
from tests.builders import make_df, make_message, news, write_table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    collect_sorted_rows,
)
from tests.job_statements import SQL_BY_JOB
from tickertone.functions import text
from tickertone.functions.sentiment import ContextRules
from tickertone.learning.python_models import word_table_scorer
from tickertone.operators.lexicon import (
    FINANCE_TERMS,
    extend_lexicon,
    build_finance_lexicon,
    merge_lexicons,
)
from tickertone.operators.scoring import LexiconScorer, ModelScorer
from tickertone.plans import scoring, scoring_sql, signals, signals_sql, streams
from tickertone.plans.workspace import Workspace
from tickertone.session import materialize
from tickertone.settings import DEFAULT_SETTINGS, Settings

# Expected sum of adjusted valences (including emphasis) for each text, using the finance lexicon.
VALENCE_CASES = {
    "stocks rally": 2.0,
    "stocks RALLY": 2.733,
    "STOCKS RALLY": 2.0,
    "STOCKS RALLY 10%": 2.733,
    "stocks really rally": 2.293,
    "barely any real rally": 2 - 0.293 * 0.9,
    "very far from any rally": 2.0,
    "shares sharply plunge": -3.093,
    "stocks did not rally": -1.48,
    "stocks DIDN'T ever not rally": 2 * 0.74 * 0.74,
    "stocks rally but bonds plunge": 1 - 4.2,
    "but fraud, but merger": -5.1 + 1.5,
    "stocks rally!": 2.292,
    "stocks rally!!!!!!": 2 + 4 * 0.292,
    "fraud?": -3.4,
    "fraud???": -3.94,
    "fraud?????": -4.36,
    "rally and recall!!!": 0.0,
    "(sell-off) “rally”": -2.3,
    "firm beats estimates": 0.0,
    " \n\t": 0.0,
    "": 0.0,
    None: 0.0,
}

PHRASE_CASES = {
    "firm beats estimates and raises guidance": (2, 6.2),
    "raised guidance cut": (1, 3.2),
    "firm never BEAT, estimates": (1, 3.733 * -0.74),
    "short rally squeeze": (0, 2.0),
    None: (0, 0.0),
}


def compound(valence_sum):
    return round(valence_sum / math.sqrt(valence_sum**2 + 15), 4)


def make_text_df(spark, values):
    return make_df(spark, "text string", [(value,) for value in values])


@pytest.fixture(scope="module")
def scorer(spark):
    return LexiconScorer(build_finance_lexicon(spark))


@pytest.fixture(scope="module")
def phrase_scorer(spark):
    return LexiconScorer(build_finance_lexicon(spark), phrases=True)


def test_tokenize(spark):
    cases = {
        "a bb  (c.c)!\n--": ["bb", "c.c"],
        "😀 😀😀 é. $5%": ["😀😀"],
        "x\N{NO-BREAK SPACE}y\N{IDEOGRAPHIC SPACE}z_z_": ["z_z"],
        None: [],
    }
    assert_same_rows(
        make_text_df(spark, cases).select("text", text.tokenize("text")), cases.items()
    )


def test_compound_scores(spark, scorer):
    expected = [
        (value, compound(valence_sum)) for value, valence_sum in VALENCE_CASES.items()
    ]
    assert_same_rows(scorer.score(make_text_df(spark, VALENCE_CASES), "text"), expected)


def test_phrase_counts_and_scores(spark, phrase_scorer):
    analyzed = phrase_scorer.analyze(make_text_df(spark, PHRASE_CASES), "text")
    expected = [
        (value, count, compound(total))
        for value, (count, total) in PHRASE_CASES.items()
    ]
    assert_same_rows(analyzed.select("text", "phrase_count", "compound"), expected)


def test_sentiment_labels_and_proportions(spark, scorer):
    expected = [
        ("maker shares plunge after recall notice", "bearish", 0.0, 0.63, 0.37),
        ("rally meets recall!", "neutral", 0.429, 0.429, 0.143),
        ("big rally!", "bullish", 0.767, 0.0, 0.233),
        ("! ?", "neutral", 0.0, 0.0, 1.0),
    ]
    analyzed = scorer.analyze(make_text_df(spark, [row[0] for row in expected]), "text")
    assert_same_rows(
        analyzed.select("text", "label", "positive", "negative", "neutral"), expected
    )


def test_explain_includes_matched_phrases(spark, phrase_scorer):
    matches = phrase_scorer.explain(
        make_text_df(spark, ["no rally but guidance cut"]), "text"
    )
    assert_same_rows(matches, [(1, "rally", 1.0), (3, "guidance cut", -4.8)])


def test_context_rules_are_configurable(spark):
    scorer = LexiconScorer(
        build_finance_lexicon(spark), rules=ContextRules(negators="no")
    )
    scored = scorer.score(make_text_df(spark, ["no rally", "not rally"]), "text")
    assert_same_rows(
        scored, [("no rally", compound(-1.48)), ("not rally", compound(2))]
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(SAMPLE_WORDS + WHITESPACE_SEPARATORS) | st.text()).map(
            "".join
        ),
        min_size=20,
    )
)
def test_scores_are_bounded_and_proportions_sum_to_one(spark, phrase_scorer, values):
    for row in collect_records(
        phrase_scorer.analyze(make_text_df(spark, values), "text")
    ):
        assert -1 <= row["compound"] <= 1
        assert row["positive"] + row["negative"] + row["neutral"] == pytest.approx(
            1, abs=0.0021
        )


def test_long_text_is_scored_without_truncation_in_linear_time(spark, phrase_scorer):
    long_text_df = materialize(
        make_text_df(spark, ["RALLY RECALL SHORT SQUEEZE RECALL " * 40_000 + "FRAUD"])
    )
    start_time = time.monotonic()
    analyzed = phrase_scorer.analyze(long_text_df, "text").filter(F.col("compound") < 0)
    assert collect_sorted_rows(analyzed.select("phrase_count", "compound")) == [
        (40_000, compound(-3.4))
    ]
    assert phrase_scorer.explain(long_text_df, "text").count() == 160_001
    assert time.monotonic() - start_time < 60


def test_joined_and_inline_lexicons_produce_same_scores(spark, awkward_dir):
    workspace = Workspace(spark, awkward_dir, DEFAULT_SETTINGS)
    inline_scorer = LexiconScorer(workspace.lexicon(), phrases=True)
    join_scorer = LexiconScorer(workspace.lexicon(), phrases=True, max_inline_terms=5)
    documents = workspace.table("documents")
    assert_same_rows(
        join_scorer.analyze(documents, "text"), inline_scorer.analyze(documents, "text")
    )


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_market_signals,
        streams.stream_news_bursts,
        streams.stream_priced_news,
    ],
)
def test_stream_supports_joined_lexicon(spark, awkward_dir, job):
    result = job(spark, awkward_dir, Settings(max_inline_terms=1, quiet=True))
    assert_matches_sql(result, SQL_BY_JOB[job], awkward_dir)


def test_stream_supports_long_lexicon_term(spark, empty_dir, tmp_path):
    write_table(empty_dir, "base_lexicon", [(1, "x" * 1000, 2.0)])
    headlines = [news("A", "10:00", "x" * 1000), news("Z", "10:03")]
    write_table(
        empty_dir,
        "news_messages",
        [make_message(*args) for args in enumerate(headlines)],
    )
    closed_windows = streams.stream_window_sentiment(
        spark, empty_dir, Settings(output_dir=str(tmp_path))
    )
    assert_same_rows(closed_windows.select("avg_sentiment"), [(compound(2.0),)])
    with pytest.raises(ValueError, match="lexicon inline, not joined"):
        join_settings = Settings(output_dir=str(tmp_path), max_inline_terms=1)
        streams.stream_window_sentiment(spark, empty_dir, join_settings)


def test_finance_terms_and_later_lines_take_precedence(spark):
    entries = [
        ("good", 1.0),
        ("good", 2.0),
        ("good", math.nan),
        ("rally", -1.0),
        (None, 1.0),
    ]
    lines = [(line_no, *entry) for line_no, entry in enumerate(entries)]
    finance_rows = [
        (term, valence, "finance") for term, valence in FINANCE_TERMS.items()
    ]
    assert len(finance_rows) == 34
    merged = merge_lexicons(make_df(spark, "base_lexicon", lines))
    assert_same_rows(merged, [("good", 2.0, "base"), *finance_rows])


def test_model_is_loaded_once_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    load_count = spark.sparkContext.accumulator(0)

    def load_model():
        load_count.add(1)
        return len

    values = ["a", None, "ccc", "dd", ""]
    scored = ModelScorer(load_model).score(
        make_text_df(spark, values).coalesce(1), "text"
    )
    assert_same_rows(scored, [(value, float(len(value or ""))) for value in values])
    assert load_count.value == 1


def test_signals_match_sql_with_joined_lexicon(spark, awkward_dir):
    result = signals.market_signals(spark, awkward_dir, Settings(max_inline_terms=0))
    assert_matches_sql(result, signals_sql.MARKET_SIGNALS, awkward_dir)


def test_word_table_over_size_limit_falls_back_to_join(spark, awkward_dir):
    workspace = Workspace(spark, awkward_dir, DEFAULT_SETTINGS)
    scorer = word_table_scorer(workspace.lexicon(), max_bytes=100)
    scored = scorer.score(workspace.table("market_news"), "headline", "model_score")
    expected_sql = scoring_sql.WORD_TABLE_SCORES
    assert not isinstance(scorer, ModelScorer)
    assert_matches_sql(scored.select("seq", "model_score"), expected_sql, awkward_dir)


def test_lexicon_file_preserves_line_order_across_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 200)
    lines = [f"good\t{i / 100}\t0.9\t[2, 1]" for i in range(100)] + [
        "bad\t?",
        "",
        "odd",
    ]
    (tmp_path / "words.txt").write_text("\r\n".join(lines))
    merged = scoring.merge_lexicons(
        spark, "unused", Settings(lexicon_file=f"{tmp_path}/words.txt")
    )
    assert collect_sorted_rows(merged.filter(F.col("origin") == "base")) == [
        ("good", 0.99, "base")
    ]


def test_configured_model_is_used_in_batch_and_streaming(spark, awkward_dir, tmp_path):
    (tmp_path / "always_upbeat.py").write_text(
        "def load():\n    return lambda text: 0.5\n"
    )
    spark.sparkContext.addPyFile(str(tmp_path / "always_upbeat.py"))
    model_settings = Settings(model="always_upbeat:load")
    scores = scoring.score_with_model(spark, awkward_dir, model_settings).select(
        "model_score"
    )
    window_means = streams.stream_window_sentiment(
        spark, awkward_dir, model_settings
    ).select("avg_sentiment")
    assert (
        collect_sorted_rows(scores.distinct())
        == collect_sorted_rows(window_means.distinct())
        == [(0.5,)]
    )


def test_extend_lexicon_adds_valid_terms_without_overriding_existing(spark):
    extra_terms = [
        ("rally", -1.0),
        ("zing", 1.0),
        ("zing", 2.0),
        ("blah", math.nan),
        (None, 1.0),
    ]
    merged = merge_lexicons(make_df(spark, "base_lexicon", []))
    extended = extend_lexicon(
        merged, make_df(spark, "term string, valence double", extra_terms)
    )
    assert_same_rows(extended, [*collect_sorted_rows(merged), ("zing", 1.5, "learned")])
