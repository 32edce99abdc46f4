"""Jobs that read, backfill and audit the message topics."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators import message_checks
from tickertone.operators.history import CHRONOLOGICAL_ORDER, summarize_revisions
from tickertone.operators.messages import decode, decode_events, decode_signals, encode
from tickertone.plans.workspace import Workspace
from tickertone.schemas import NEWS_SCHEMA, QUOTE_SCHEMA, SIGNAL_SCHEMA
from tickertone.session import materialize
from tickertone.settings import DEFAULT_SETTINGS, Settings
from tickertone.sources.stores import write_snapshot

# Label used in reports for each topic kind.
TOPIC_LABELS = {"quote": "quotes", "news": "news", "signal": "signals"}


def union_topics(
    build_df: Callable[[str], DataFrame], kinds: Iterable[str]
) -> DataFrame:
    """Union the results of `build_df` for each topic kind, adding a `topic` label column."""
    topic_dfs = [
        build_df(kind).select(F.lit(TOPIC_LABELS[kind]).alias("topic"), "*")
        for kind in kinds
    ]
    return reduce(DataFrame.unionByName, topic_dfs)


def _cast_messages_to_text(messages: DataFrame) -> DataFrame:
    text_columns = [
        F.col(name).cast("string").alias(f"message_{name}") for name in ("key", "value")
    ]
    return messages.select("seq", *text_columns)


def decode_quote_messages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decode every quote message into typed columns, with nulls where parsing fails."""
    return decode(Workspace(spark, data_dir, settings).messages("quote"), QUOTE_SCHEMA)


def decode_news_messages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decode every news message into typed columns, with nulls where parsing fails."""
    return decode(Workspace(spark, data_dir, settings).messages("news"), NEWS_SCHEMA)


def read_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the signal topic into a DataFrame, including revisions and skipping malformed messages."""
    return decode_signals(Workspace(spark, data_dir, settings).messages("signal"))


def signal_revisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize each window's published label changes to measure provisional signal stability.

    Messages are ordered by `seq`, and unlabelled ones are dropped. `settled_at` is the broker append
    time of the last message that changed the label, or of the first message if it never changed.
    """
    messages = Workspace(spark, data_dir, settings).messages("signal")
    published = decode_signals(messages, "signal", keep=["appended_at"])
    return summarize_revisions(materialize(published.dropna(subset="signal")))


def publish_signal_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay the stored signals to a topic, oldest window first, to backfill a new consumer.

    A window is skipped if it matches its latest message on the topic. The result contains each
    window's message, whether newly or previously published, with the `seq` of its history row.
    """
    workspace = Workspace(spark, data_dir, settings)
    signals = materialize(workspace.current_signals())
    workspace.target_topic("signal").publish(
        signals, SIGNAL_SCHEMA, order=CHRONOLOGICAL_ORDER
    )
    return _cast_messages_to_text(encode(signals, SIGNAL_SCHEMA))


def publish_archives(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay archived quotes and news to their topics so streaming jobs can process past sessions."""
    workspace = Workspace(spark, data_dir, settings)
    archives = {
        "quote": ("market_quotes", QUOTE_SCHEMA),
        "news": ("market_news", NEWS_SCHEMA),
    }

    def publish(kind: str) -> DataFrame:
        table_name, schema = archives[kind]
        topic = workspace.target_topic(kind)
        topic.publish(
            workspace.table(table_name), schema, order=["seq"], identity=["seq"]
        )
        return _cast_messages_to_text(topic.read())

    return union_topics(publish, archives)


def quarantine_messages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Quarantine invalid messages with their raw bytes, topic position and rejection reason."""
    workspace = Workspace(spark, data_dir, settings)

    def find_invalid(kind: str) -> DataFrame:
        time_field = "window_start" if kind == "signal" else "timestamp"
        return message_checks.find_invalid_messages(
            workspace.messages(kind), time_field
        )

    invalid_messages = union_topics(find_invalid, TOPIC_LABELS)
    quarantined = write_snapshot(
        invalid_messages, workspace.output("message_quarantine")
    )
    value_bytes = F.coalesce(F.octet_length("value"), F.lit(0)).alias("value_bytes")
    return quarantined.select("topic", "seq", "reason", value_bytes)


def late_message_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find quotes and news that exceeded the allowed lateness, and count the windows they missed."""
    workspace = Workspace(spark, data_dir, settings)
    events = union_topics(
        lambda kind: decode_events(workspace.messages(kind)), ["quote", "news"]
    )
    return message_checks.find_late_records(
        materialize(events), settings.lateness, settings.windows
    )


def lost_message_ranges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find offset gaps in each topic partition, which streaming jobs skip silently."""
    workspace = Workspace(spark, data_dir, settings)
    messages = union_topics(
        lambda kind: workspace.source_topic(kind).read(), TOPIC_LABELS
    )
    return message_checks.find_offset_gaps(messages)
