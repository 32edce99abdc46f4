"""Jobs that score text sentiment and evaluate the lexicon."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions import sentiment
from tickertone.learning.python_models import word_table_scorer
from tickertone.operators import lexicon_checks
from tickertone.plans.workspace import Workspace
from tickertone.settings import DEFAULT_SETTINGS, Settings

_PROPORTION_COLUMNS = ("positive", "negative", "neutral")


def merge_lexicons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the merged scoring lexicon, with finance terms overriding general terms."""
    return Workspace(spark, data_dir, settings).lexicon()


def token_valences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Explain headline scores by returning each lexicon match with its context-adjusted valence."""
    workspace = Workspace(spark, data_dir, settings)
    headlines = workspace.text_table("market_news").select("seq", "headline")
    return workspace.lexicon_scorer().explain(headlines, "headline")


def score_headlines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score every archived headline from -1 to 1 and label it bullish, bearish or neutral."""
    workspace = Workspace(spark, data_dir, settings)
    scored = workspace.scorer.score(workspace.text_table("market_news"), "headline")
    return scored.select(
        "seq", "compound", sentiment.label(F.col("compound")).alias("label")
    )


def polarity_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the positive, negative and neutral proportions of each archived headline."""
    workspace = Workspace(spark, data_dir, settings)
    analyzed = workspace.lexicon_scorer().analyze(
        workspace.text_table("market_news"), "headline"
    )
    return analyzed.select("seq", *_PROPORTION_COLUMNS)


def score_corpus(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each document's score, label and polarity proportions from its full text."""
    workspace = Workspace(spark, data_dir, settings)
    analyzed = workspace.lexicon_scorer().analyze(
        workspace.text_table("documents"), "text"
    )
    return analyzed.select("doc_id", "compound", "label", *_PROPORTION_COLUMNS)


def score_phrases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score the archived headlines with matching enabled for bigrams such as "guidance cut"."""
    workspace = Workspace(spark, data_dir, replace(settings, phrases=True))
    analyzed = workspace.lexicon_scorer().analyze(
        workspace.text_table("market_news"), "headline"
    )
    return analyzed.select("seq", "phrase_count", "compound", "label")


def score_with_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score the archived headlines with the configured model, falling back to a word lookup table."""
    workspace = Workspace(spark, data_dir, settings)
    configured_model = settings.model or settings.transformer or settings.classifier
    scorer = (
        workspace.scorer if configured_model else word_table_scorer(workspace.lexicon())
    )
    scored = scorer.score(
        workspace.text_table("market_news"), "headline", "model_score"
    )
    return scored.select("seq", "model_score")


def transformer_sentiment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score and label the archived headlines with the configured pretrained transformer."""
    if not settings.transformer:
        raise ValueError("transformer_sentiment needs the transformer setting")
    return score_headlines(spark, data_dir, settings)


def headline_summary_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find news records whose summary has the opposite polarity to the headline used for signals."""
    workspace = Workspace(spark, data_dir, settings)
    conflicts = lexicon_checks.find_summary_conflicts(
        workspace.text_table("market_news"), workspace.scorer
    )
    return conflicts.select("seq", "ticker", "headline_compound", "summary_compound")


def evaluate_scorer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the lexicon scorer's confusion matrix on labelled headlines, with and without phrases."""
    workspace = Workspace(spark, data_dir, settings)
    return lexicon_checks.compute_confusion_matrix(
        workspace.text_table("headline_labels"), workspace.lexicon_scorer()
    )


def lexicon_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which lexicon terms contribute to headline scores and which never match."""
    workspace = Workspace(spark, data_dir, settings)
    headlines = workspace.text_table("market_news").select("seq", "ticker", "headline")
    matches = workspace.lexicon_scorer().explain(headlines, "headline")
    return lexicon_checks.compute_term_usage(matches, workspace.lexicon())


def approx_unscored_terms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each day's frequent out-of-vocabulary headline words as candidates for the lexicon."""
    workspace = Workspace(spark, data_dir, settings)
    return lexicon_checks.find_unscored_terms(
        workspace.text_table("market_news"), workspace.lexicon()
    )
