"""Jobs that train models on hand-labelled headlines."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickertone.learning import classifier, labels
from tickertone.plans.signals import compute_signals_from_archive
from tickertone.plans.workspace import Workspace, log
from tickertone.settings import DEFAULT_SETTINGS, Settings
from tickertone.sources.stores import write_snapshot

MODEL_NAME = "headline_classifier"


def train_headline_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train and save a headline classifier, and return its predictions on the 20% holdout set.

    The holdout accuracy is logged and saved alongside the model.
    """
    workspace = Workspace(spark, data_dir, settings)
    headline_labels = workspace.table("headline_labels")
    votes = labels.count_votes_per_headline(headline_labels)
    model = write_snapshot(classifier.train(votes), workspace.output(MODEL_NAME))
    predictions = classifier.predict_held_out(
        headline_labels, votes, classifier.ClassifierScorer(model)
    )
    predictions = write_snapshot(predictions, workspace.output("held_out_predictions"))
    metrics = write_snapshot(
        classifier.accuracy(predictions), workspace.output("held_out_accuracy")
    ).first()
    log.info(
        "accuracy on %d held-out labels: %s", metrics["held_out"], metrics["accuracy"]
    )
    return predictions


def learn_lexicon(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Learn term valences from labelled headlines and save them as an extra scoring lexicon."""
    workspace = Workspace(spark, data_dir, settings)
    lexicon = labels.learn_lexicon(workspace.table("headline_labels"))
    return write_snapshot(lexicon, workspace.output("learned_lexicon"))


def learned_market_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute signals with a classifier instead of the lexicon, training one if none is configured."""
    if not settings.classifier:
        workspace = Workspace(spark, data_dir, settings)
        model = classifier.train(
            labels.count_votes_per_headline(workspace.table("headline_labels"))
        )
        settings = replace(settings, classifier=workspace.output(MODEL_NAME))
        write_snapshot(model, settings.classifier)
    return compute_signals_from_archive(Workspace(spark, data_dir, settings))
