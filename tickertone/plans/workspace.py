"""Resolve the inputs, outputs and scorer for a job run from its settings."""

import logging
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import cached_property, partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertone.learning.classifier import MODEL_SCHEMA, ClassifierScorer
from tickertone.learning.python_models import transformer_model
from tickertone.operators.articles import flatten_articles
from tickertone.operators.history import current_signals
from tickertone.operators.lexicon import (
    MicroBatchRequiredError,
    extend_lexicon,
    merge_lexicons,
)
from tickertone.operators.messages import decode_news, decode_quotes
from tickertone.operators.records import filter_valid_events, watched
from tickertone.operators.scoring import LexiconScorer, ModelScorer, Scorer
from tickertone.schemas import (
    SEQUENCE_SCHEMA,
    DOUBLE,
    EVENT_SCHEMA,
    LEXICON_SCHEMA,
    TABLE_SCHEMAS,
    record,
)
from tickertone.session import get_working_dir
from tickertone.settings import Settings
from tickertone.sources.folders import Folder
from tickertone.sources.stores import AppendTable, read_stored, write_snapshot
from tickertone.sources.tables import (
    read_files,
    read_lexicon_file,
    repartition_if_needed,
    read_parquet_stream,
    get_table_path,
)
from tickertone.sources.topics import KAFKA_SCHEME, Topic, open_topic
from tickertone.streaming.runner import StreamRun, finish, start_fan_out

log = logging.getLogger("tickertone")

# Kafka topic name for each message kind.
KAFKA_TOPICS = {
    "quote": "market-quotes",
    "news": "market-news",
    "signal": "sentiment-insights",
}

_SCORED_NEWS_SCHEMA = record(SEQUENCE_SCHEMA, EVENT_SCHEMA, compound=DOUBLE)


class Workspace:
    """Resolves table and topic locations so that jobs can refer to them by name."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.settings = settings
        self._feeders: list[StreamingQuery] = []

    def table(self, name: str) -> DataFrame:
        """Read the input table `name`. A path override may point to another job's output."""
        read_fn = read_stored if name in self.settings.table_paths else read_files
        return read_fn(self.spark, self._input(name), TABLE_SCHEMAS[name])

    def text_table(self, name: str) -> DataFrame:
        """Read the input table `name`, repartitioned as needed for parallel parsing or scoring."""
        return repartition_if_needed(self.table(name))

    def table_stream(self, name: str) -> DataFrame:
        """Read the input table `name` as a file stream."""
        return read_parquet_stream(self.spark, self._input(name), TABLE_SCHEMAS[name])

    def text_stream(self, name: str) -> DataFrame:
        """Stream the input table `name`. Non-live runs repartition it for parallel parsing."""
        stream_df = self.table_stream(name)
        return (
            stream_df
            if self.settings.live
            else repartition_if_needed(stream_df, self.table(name))
        )

    def watchlist(self) -> DataFrame:
        """Return the configured tickers, falling back to the watchlist table."""
        if not self.settings.watchlist:
            return self.table("watchlist")
        tickers = [(ticker,) for ticker in self.settings.watchlist]
        return self.spark.createDataFrame(tickers, TABLE_SCHEMAS["watchlist"])

    def watched(self, polls_df: DataFrame) -> DataFrame:
        """Filter polls to watchlist tickers. A configured list is pushed down into the scan."""
        if self.settings.watchlist:
            return polls_df.filter(polls_df["ticker"].isin(*self.settings.watchlist))
        return watched(polls_df, self.watchlist())

    def sightings(self) -> DataFrame:
        """Return one row per listed article per news poll."""
        return flatten_articles(self.text_table("news_polls"))

    def current_signals(self, *columns: str) -> DataFrame:
        """Return the latest version of each stored signal, with `columns` (default: all)."""
        history_df = self.table("signal_history")
        if columns:
            history_df = history_df.select("seq", "ticker", "window_start", *columns)
        return current_signals(history_df)

    def source_topic(self, kind: str) -> Topic:
        """Open the "quote", "news" or "signal" topic for reading.

        A live job creates a configured topic if needed, since it may start before the producer.
        """
        if address := self._topic(kind):
            return open_topic(self.spark, address, create=self.settings.live)
        return open_topic(self.spark, self._input(f"{kind}_messages"))

    def target_topic(self, kind: str) -> Topic:
        """Open the "quote", "news" or "signal" topic for publishing."""
        address = self._topic(kind) or self.output(f"{kind}_topic")
        return open_topic(self.spark, address, create=True)

    def messages(self, kind: str) -> DataFrame:
        """Read a source topic's stored messages, repartitioned as needed for parallel parsing."""
        return repartition_if_needed(self.source_topic(kind).read())

    def message_stream(self, kind: str) -> DataFrame:
        """Stream a source topic. Non-live runs repartition it for parallel parsing."""
        topic = self.source_topic(kind)
        stream_df = topic.subscribe(self.settings.batch_limit)
        return (
            stream_df
            if self.settings.live
            else repartition_if_needed(stream_df, topic.read())
        )

    def published(self, kind: str, dates: Collection[date] | None = None) -> DataFrame:
        """Read a target topic's messages, repartitioned as needed for parallel parsing."""
        return repartition_if_needed(self.target_topic(kind).read(dates))

    def lexicon(self) -> DataFrame:
        """Return the base lexicon with finance term overrides and any extra terms."""
        lexicon_path = self.settings.lexicon_file
        extra_path = self.settings.extra_lexicon
        base_df = (
            read_lexicon_file(self.spark, lexicon_path)
            if lexicon_path
            else self.table("base_lexicon")
        )
        if extra_path:
            return extend_lexicon(
                merge_lexicons(base_df),
                read_stored(self.spark, extra_path, LEXICON_SCHEMA),
            )
        return merge_lexicons(base_df)

    def lexicon_scorer(self) -> LexiconScorer:
        """Build the rule-based scorer."""
        limit = self.settings.max_inline_terms
        return LexiconScorer(
            self.lexicon(), self.settings.phrases, max_inline_terms=limit
        )

    @cached_property
    def scorer(self) -> Scorer:
        """The scorer for the configured model, or the rule-based scorer if none is set."""
        settings = self.settings
        if settings.model:
            return ModelScorer(resolve_name(settings.model))
        if settings.transformer:
            return ModelScorer(
                transformer_model(self.spark, settings.transformer), batched=True
            )
        if settings.classifier:
            model_df = read_stored(self.spark, settings.classifier, MODEL_SCHEMA)
            return ClassifierScorer(model_df, settings.max_inline_terms)
        return self.lexicon_scorer()

    def scored_news(self) -> DataFrame:
        """Return archived news that has a ticker and timestamp, with a `compound` headline score."""
        return self.scorer.score(
            filter_valid_events(self.text_table("market_news")), "headline"
        )

    def quote_feed(self, messages_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Decode the quote fields needed to compute signals."""
        return decode_quotes(
            messages_df, "close", "momentum_pct", keep=passthrough_cols
        )

    def news_feed(self, messages_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Decode the news fields needed to compute signals and score the headlines."""
        return self.scorer.score(
            decode_news(messages_df, "headline", keep=passthrough_cols), "headline"
        )

    def news_stream(self, messages_df: DataFrame, config: StreamRun) -> DataFrame:
        """Apply `news_feed` to a message stream for the query described by `config`.

        If the lexicon requires a join, a separate query scores each micro-batch into an
        intermediate table that the main query reads. That query scores all stored messages before
        this method returns.
        """
        checkpoint_dir = Folder(self.spark, config.checkpoint)
        if not checkpoint_dir.exists("scoring"):
            with suppress(MicroBatchRequiredError):
                scored_df = self.news_feed(messages_df)
                checkpoint_dir.pin("lexicon", "inline")
                return scored_df
        checkpoint_dir.pin("lexicon", "joined")
        table = AppendTable(
            self.spark, checkpoint_dir.child("scored"), _SCORED_NEWS_SCHEMA
        )
        scoring_config = replace(config, checkpoint=checkpoint_dir.child("scoring"))
        start_query = partial(
            start_fan_out, messages_df, [table.append], prepare=self.news_feed
        )
        finish(start_query(replace(scoring_config, trigger=None)))
        if config.trigger is not None:
            self._feeders.append(start_query(scoring_config))
        return table.subscribe()

    def finish(
        self, query: StreamingQuery, on_progress: Callable[[], None] | None = None
    ) -> None:
        """Wait for `query` to terminate and stop any upstream queries started by `news_stream`."""
        finish(query, on_progress, self._feeders)

    def output(self, name: str) -> str:
        """Return this run's output path for `name`."""
        return f"{self._output_dir}/{name}"

    def history_path(self, name: str) -> str:
        """Return the configured signal history path, defaulting to the output path for `name`."""
        return self.settings.history_dir or self.output(name)

    def computed_history(self, name: str) -> str:
        """Return `history_path`, pinning its window settings so incompatible signals never mix."""
        length = self.settings.window.total_seconds()
        slide = self.settings.slide.total_seconds()
        Folder(self.spark, self.history_path(name)).pin(
            "windows", f"{length}s-every-{slide}s"
        )
        return self.history_path(name)

    def report(self, name: str, skipped_df: DataFrame) -> None:
        """Write skipped input rows to the table `name` and log a warning if there are any."""
        observation = Observation()
        write_snapshot(
            skipped_df.observe(observation, F.count("*").alias("rows")),
            self.output(name),
        )
        if count := observation.get["rows"]:
            log.warning(
                "%s: %d, listed in %s", name.replace("_", " "), count, self.output(name)
            )

    def stream_run(self, name: str) -> StreamRun:
        """Return the checkpoint and trigger configuration for the streaming query `name`."""
        checkpoint_dir = self.settings.checkpoint_dir or self.output("checkpoints")
        return StreamRun(
            f"{checkpoint_dir}/{name}",
            self.settings.trigger if self.settings.live else None,
        )

    def rehearsal(self, name: str) -> "Workspace":
        """Return a sandbox that writes only under the output `name`, not to real topics or tables."""
        overrides = dict.fromkeys(
            ["history_dir", "checkpoint_dir", "signal_topic", "broker"]
        )
        sandbox_settings = replace(
            self.settings, output_dir=self.output(name), live=False, **overrides
        )
        return Workspace(self.spark, self.data_dir, sandbox_settings)

    @cached_property
    def _output_dir(self) -> str:
        output_dir = self.settings.output_dir or get_working_dir(self.spark).claim(
            "run"
        )
        log.info("writing to %s", output_dir)
        return output_dir

    def _input(self, name: str) -> str:
        return self.settings.table_paths.get(name) or get_table_path(
            self.data_dir, name
        )

    def _topic(self, kind: str) -> str | None:
        broker = self.settings.broker
        kafka_address = (
            f"{KAFKA_SCHEME}{broker}/{KAFKA_TOPICS[kind]}" if broker else None
        )
        return getattr(self.settings, f"{kind}_topic") or kafka_address
