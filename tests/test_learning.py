"""Tests for trained models: holdout accuracy, data leakage, look-ahead bias and edge cases."""

import json
import math
import random
from datetime import datetime, time

import numpy as np
import pytest

from tests.builders import at, make_df, read_rows, write_table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    collect_sorted_rows,
    run_sql,
)
from tests.tiny_network import build_summing_network
from tickertone.functions.times import MINUTE
from tickertone.learning import returns
from tickertone.learning.python_models import transformer_model
from tickertone.operators.scoring import ModelScorer
from tickertone.plans import backtest, learning, scoring, signals_sql
from tickertone.plans.backtest_sql import FORWARD_RETURNS
from tickertone.plans.common_sql import VALID_LABELS, signal_label
from tickertone.plans.scoring_sql import LABELLED_HEADLINES, build_tokens_query
from tickertone.schemas import DOUBLE, record
from tickertone.settings import Settings
from tickertone.sources.stores import read_stored

RETURNS_SCHEMA = (
    "ticker string, window_start timestamp, window_end timestamp, avg_sentiment double, "
    "avg_momentum_pct double, return_5m_pct double, return_15m_pct double"
)

HELD_OUT_SQL = f"""
    SELECT label_id, label FROM ({VALID_LABELS})
    QUALIFY min(label_id) OVER (PARTITION BY headline) % 5 = 0"""


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.75), ("sf0.1", 0.85)])
def test_held_out_accuracy(spark, data_root, tmp_path, scale, least):
    settings = Settings(output_dir=str(tmp_path))
    predictions = learning.train_headline_classifier(
        spark, data_root / scale, settings
    ).toPandas()
    accuracy = (predictions["predicted"] == predictions["label"]).mean()
    assert accuracy >= least
    assert predictions["model_score"].between(-1, 1).all()
    reported = read_stored(
        spark, f"{tmp_path}/held_out_accuracy", record(accuracy=DOUBLE)
    )
    assert_same_rows(reported, [(float(accuracy),)])


def test_held_out_labels_do_not_leak_into_training(spark, awkward_dir, empty_dir):
    predictions = learning.train_headline_classifier(spark, awkward_dir)
    assert_matches_sql(
        predictions.select("label_id", "label"), HELD_OUT_SQL, awkward_dir
    )
    held_out_ids = {row["label_id"] for row in collect_records(predictions)}
    labels = read_rows(awkward_dir, "headline_labels")
    relabelled = [
        row | {"label": "bearish"} if row["label_id"] in held_out_ids else row
        for row in labels
    ]
    write_table(empty_dir, "headline_labels", relabelled)
    retrained_predictions = learning.train_headline_classifier(spark, empty_dir)
    assert_same_rows(retrained_predictions.drop("label"), predictions.drop("label"))


def test_empty_training_set_predicts_neutral(spark, empty_dir):
    write_table(
        empty_dir,
        "headline_labels",
        [(5, "shares rally", "bullish"), (6, None, "bullish")],
    )
    predictions = learning.train_headline_classifier(spark, empty_dir)
    assert collect_sorted_rows(predictions) == [(5, "bullish", "neutral", 0)]


def test_learned_and_rule_based_signals_have_same_windows_and_correlated_sentiment(
    spark, data_root
):
    data_dir = data_root / "sf0.01"
    learned = learning.learned_market_signals(spark, data_dir).toArrow()
    rule_based = run_sql(signals_sql.MARKET_SIGNALS, data_dir)
    sentiment_cols = ["avg_sentiment", "signal"]
    assert_same_rows(
        learned.drop_columns(sentiment_cols), rule_based.drop_columns(sentiment_cols)
    )
    joined = learned.to_pandas().merge(
        rule_based.to_pandas(), on=["ticker", "window_start"]
    )
    assert joined["avg_sentiment_x"].corr(joined["avg_sentiment_y"]) > 0.5


def test_learned_signals_match_aggregated_headline_scores_on_edge_cases(
    spark, awkward_dir, tmp_path
):
    signals = learning.learned_market_signals(
        spark, awkward_dir, Settings(str(tmp_path))
    )
    model_settings = Settings(
        classifier=f"{tmp_path}/{learning.MODEL_NAME}", max_inline_terms=0
    )
    scoring.score_with_model(spark, awkward_dir, model_settings).write.parquet(
        f"{tmp_path}/scores"
    )
    scored_sql = f"FROM market_news JOIN '{tmp_path}/scores/*.parquet' USING (seq)"
    expected_sql = f"""
        SELECT ticker, window_start, window_end, avg_sentiment, last_close, avg_momentum_pct,
               {signal_label()} AS signal
        FROM (SELECT ticker, window_start, avg(model_score) AS avg_sentiment
              FROM ({signals_sql.build_windowed_query(scored_sql)}) GROUP BY ALL)
        JOIN ({signals_sql.QUOTE_WINDOWS}) USING (ticker, window_start)"""
    assert_matches_sql(signals, expected_sql, awkward_dir)
    blank_scores_sql = f"SELECT DISTINCT model_score {scored_sql} WHERE coalesce(trim(headline, ' \n'), '') = ''"
    assert collect_sorted_rows(run_sql(blank_scores_sql, awkward_dir)) == [(0,)]


def test_learned_lexicon_has_correct_polarity_and_improves_accuracy(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.1"
    learned = learning.learn_lexicon(
        spark, data_dir, Settings(output_dir=str(tmp_path))
    )
    frequent_terms = [row for row in collect_records(learned) if row["headlines"] >= 20]
    for label, sign in (("bullish", 1), ("bearish", -1)):
        valences = [
            row["valence"] * sign
            for row in frequent_terms
            if row[label] >= 0.8 * row["headlines"]
        ]
        assert valences and all(0 < valence <= 4 for valence in valences)

    def count_correct(settings):
        confusion_matrix = scoring.evaluate_scorer(
            spark, data_root / "sf0.01", settings
        )
        return sum(
            row["headlines"]
            for row in collect_records(confusion_matrix.where("label = predicted"))
        )

    assert count_correct(
        Settings(extra_lexicon=f"{tmp_path}/learned_lexicon")
    ) > count_correct(Settings())


def test_learned_terms_are_counted_once_per_row(spark, awkward_dir):
    expected_sql = f"""
        SELECT term, count(*) AS headlines, count(*) FILTER (label = 'bullish') AS bullish,
               count(*) FILTER (label = 'bearish') AS bearish
        FROM (SELECT DISTINCT id, term FROM ({build_tokens_query(LABELLED_HEADLINES)}))
        JOIN headline_labels ON label_id = id GROUP BY term HAVING headlines >= 5"""
    assert_matches_sql(
        learning.learn_lexicon(spark, awkward_dir).drop("valence"),
        expected_sql,
        awkward_dir,
    )


def test_fitted_weights_match_least_squares(spark, awkward_dir):
    forward_returns = run_sql(FORWARD_RETURNS, awkward_dir).to_pandas()
    expected = []
    for minutes in (5, 15):
        points = forward_returns[
            ["avg_sentiment", "avg_momentum_pct", f"return_{minutes}m_pct"]
        ].to_numpy()
        sentiment, momentum, target = points[np.isfinite(points).all(axis=1)].T
        design_matrix = np.column_stack(
            [np.ones(len(target)), sentiment, np.clip(momentum / 5, -1, 1)]
        )
        weights, (residual,), *_ = np.linalg.lstsq(design_matrix, target)
        r_squared = 1 - residual / (len(target) * target.var())
        expected.append((minutes, len(target), *weights.tolist(), float(r_squared)))
    assert_same_rows(backtest.fit_signal_weights(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    ("points", "fit"),
    [
        (
            [(0.1, 0.7, 1.0), (0.2, 1.4, 3.0), (0.3, 2.1, 2.0), (0.7, 4.9, 5.0)],
            [None] * 4,
        ),
        ([(0.1, 6.0, 1.0), (0.2, 7.0, 3.0), (0.5, 9.0, 2.0)], [None] * 4),
        ([(0.1, 1.0, 0.3), (0.2, 4.0, 0.3), (0.5, 2.0, 0.3)], [0.3, 0.0, 0.0, None]),
    ],
    ids=["collinear", "all clamped", "constant returns"],
)
def test_degenerate_fits_return_null_for_undefined_estimates(spark, points, fit):
    forward_returns = make_df(
        spark, RETURNS_SCHEMA, [("A", None, None, *point) for point in points]
    )
    assert_same_rows(
        returns.fit_weights(forward_returns),
        [(5, len(points), *fit), (15, 0, *[None] * 4)],
    )


def test_walk_forward_auc_exceeds_random_baseline(spark, data_root):
    predictions = backtest.walk_forward_direction(spark, data_root / "sf0.1").toPandas()
    predictions = predictions[predictions["training_rows"] >= 1000]
    ranks = predictions["up_probability"].rank()
    n_pos = predictions["went_up"].sum()
    auc = (ranks[predictions["went_up"]].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(predictions) - n_pos)
    )
    assert auc >= 0.55


def test_walk_forward_trains_only_on_outcomes_known_at_start_of_day(spark):
    rng = random.Random(2)
    window_ends = [
        at(time_str, day)
        for day in (10, 11, 13)
        for time_str in ("00:00", "15:00", "23:55", "23:56")
    ]
    rows = [
        (
            ticker,
            end - 5 * MINUTE,
            end,
            rng.uniform(-1, 1),
            rng.uniform(-9, 9),
            rng.gauss(0, 1),
        )
        for ticker in "ABC"
        for end in window_ends
    ]
    invalid_rows = [
        ("D", None, at("12:00", 10), math.nan, 1.0, 1.0),
        ("E", None, at("12:00", 10), 0.0, 1.0),
    ]
    predictions = returns.walk_forward(
        make_df(spark, RETURNS_SCHEMA, rows + invalid_rows)
    )

    expected = []
    for ticker, start, end, _, _, forward_return in rows:
        midnight = datetime.combine(end.date(), time(), end.tzinfo)
        if training_count := sum(row[2] + 5 * MINUTE <= midnight for row in rows):
            expected.append((ticker, start, training_count, forward_return > 0))
    assert_same_rows(predictions.drop("up_probability"), expected)

    perturbed_rows = [(*row[:5], -row[5]) if row[2].day == 13 else row for row in rows]
    perturbed_predictions = returns.walk_forward(
        make_df(spark, RETURNS_SCHEMA, perturbed_rows)
    )
    assert_same_rows(perturbed_predictions.drop("went_up"), predictions.drop("went_up"))


@pytest.fixture(scope="module")
def network_folder(tmp_path_factory):
    """Write a toy ONNX classifier where "up" and "down" each add 1 to their class's logit."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    model_dir = tmp_path_factory.mktemp("network")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"up": 0, "down": 1, "?": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    id2label = {"0": "Positive", "1": "Negative", "2": "Neutral"}
    (model_dir / "config.json").write_text(json.dumps({"id2label": id2label}))
    (model_dir / "model.onnx").write_bytes(
        build_summing_network([[1, 0, 0], [0, 1, 0], [0, 0, 0]])
    )
    return str(model_dir)


def expected_network_score(n_up, n_down):
    return (math.exp(n_up) - math.exp(n_down)) / (math.exp(n_up) + math.exp(n_down) + 1)


def test_transformer_scores_long_texts_in_chunks(spark, network_folder):
    expected = {
        "up": expected_network_score(1, 0),
        "down and down": expected_network_score(0, 2),
        "up up up up so down": (
            4 * expected_network_score(4, 0) + 2 * expected_network_score(0, 1)
        )
        / 6,
        " ": 0.0,
        None: 0.0,
    }
    scorer = ModelScorer(
        transformer_model(spark, network_folder, max_tokens=4), batched=True
    )
    texts = make_df(spark, "text string", zip(expected)).coalesce(1)
    assert_same_rows(scorer.score(texts, "text"), expected.items())


def test_transformer_setting_overrides_lexicon_scorer(spark, empty_dir, network_folder):
    write_table(empty_dir, "market_news", [{"seq": 1, "headline": "rally down"}])
    scored = scoring.transformer_sentiment(
        spark, empty_dir, Settings(transformer=network_folder)
    )
    assert_same_rows(scored, [(1, expected_network_score(0, 1), "bearish")])
