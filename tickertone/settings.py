"""Settings shared by all jobs. Each is also exposed as a command-line option."""

from dataclasses import dataclass, field
from datetime import timedelta

from tickertone.functions.signal import SignalFormula
from tickertone.functions.times import DAY, HOUR, MINUTE, SECOND
from tickertone.operators.lexicon import MAX_INLINE_TERMS
from tickertone.operators.windows import DEFAULT_LATENESS, SlidingWindows
from tickertone.schemas import TABLE_SCHEMAS


def _setting_field(default, help_text: str):
    return field(default=default, metadata={"help": help_text})


@dataclass(frozen=True)
class Settings:
    """Data locations and job parameters. Each job ignores the settings it does not use."""

    output_dir: str | None = _setting_field(
        None,
        "folder for all that a job writes (default: a new one under spark.checkpoint.dir)",
    )
    history_dir: str | None = _setting_field(
        None, "where to write the signal history instead"
    )
    dashboard_dir: str | None = _setting_field(
        None, "where a stream keeps the dashboard's tables"
    )
    checkpoint_dir: str | None = _setting_field(
        None, "where streams save their progress instead"
    )
    quote_topic: str | None = _setting_field(
        None, "quote topic: a folder or kafka://host:port/name"
    )
    news_topic: str | None = _setting_field(
        None, "news topic: a folder or kafka://host:port/name"
    )
    signal_topic: str | None = _setting_field(
        None, "signal topic: a folder or kafka://host:port/name"
    )
    broker: str | None = _setting_field(
        None, "host:port of a Kafka broker that has all three topics"
    )
    tables: tuple[str, ...] = _setting_field(
        (), "input tables that lie elsewhere, as NAME=PATH,..."
    )

    watchlist: tuple[str, ...] = _setting_field(
        (), "tickers to ingest, in place of the watchlist table"
    )

    window: timedelta = _setting_field(
        SlidingWindows.length, "length of a signal window"
    )
    slide: timedelta = _setting_field(
        SlidingWindows.slide, "time between the starts of two windows"
    )
    lateness: timedelta = _setting_field(
        DEFAULT_LATENESS, "how long past its end a window takes records"
    )
    sentiment_weight: float = _setting_field(
        SignalFormula.sentiment_weight, "weight of sentiment"
    )
    momentum_weight: float = _setting_field(
        SignalFormula.momentum_weight, "weight of momentum"
    )
    cutoff: float = _setting_field(
        SignalFormula.cutoff, "least score of a signal that takes a side"
    )
    strong_cutoff: float = _setting_field(
        SignalFormula.strong_cutoff, "least score of a strong signal"
    )

    phrases: bool = _setting_field(False, "also match the lexicon's two-word terms")
    lexicon_file: str | None = _setting_field(
        None, "tab-separated word list, in place of base_lexicon"
    )
    extra_lexicon: str | None = _setting_field(
        None, "table of further terms, as from learn_lexicon"
    )
    max_inline_terms: int = _setting_field(
        MAX_INLINE_TERMS, "largest lexicon that is not joined"
    )
    classifier: str | None = _setting_field(
        None, "score with this train_headline_classifier model"
    )
    transformer: str | None = _setting_field(
        None, "score with the ONNX text classifier in this folder"
    )
    model: str | None = _setting_field(
        None, "score with the model that this module:function loads"
    )

    live: bool = _setting_field(
        False, "keep a stream running instead of stopping after stored input"
    )
    trigger: timedelta = _setting_field(MINUTE, "how often a live stream writes")
    refresh: timedelta = _setting_field(
        5 * SECOND, "how often a live dashboard is refreshed"
    )
    batch_limit: int = _setting_field(
        0,
        "most files or broker messages that a micro-batch takes from a topic; the rest wait",
    )
    quiet: bool = _setting_field(False, "don't print streamed signals")
    article_memory: timedelta = _setting_field(
        DAY, "how long an unlisted article is remembered"
    )
    poll_delay: timedelta = _setting_field(
        HOUR, "how much longer it is kept for polls that land late"
    )

    buffer_size: int = _setting_field(500, "signal messages that the dashboard shows")
    places: int = _setting_field(5, "tickers on each side of a ranking")
    loads: int = _setting_field(3, "loads in which stored polls are merged")

    def __post_init__(self):
        SlidingWindows(self.window, self.slide)
        if malformed := [entry for entry in self.tables if "=" not in entry]:
            raise ValueError(f"tables must be given as NAME=PATH, not {malformed[0]}")
        if unknown := set(self.table_paths) - set(TABLE_SCHEMAS):
            raise ValueError(f"no such input tables: {', '.join(sorted(unknown))}")
        if sum(map(bool, (self.classifier, self.transformer, self.model))) > 1:
            raise ValueError("choose one of classifier, transformer and model")
        if min(self.buffer_size, self.places, self.loads) < 1:
            raise ValueError("buffer_size, places and loads must be at least 1")
        if min(self.trigger, self.refresh, self.article_memory) <= timedelta(0):
            raise ValueError("trigger, refresh and article_memory must be positive")
        if self.live and not self.output_dir:
            raise ValueError(
                "a live job needs an output_dir, or it could never be resumed"
            )

    @property
    def table_paths(self) -> dict[str, str]:
        """Path overrides for input tables outside the data directory, keyed by table name."""
        return dict(entry.split("=", 1) for entry in self.tables)

    @property
    def windows(self) -> SlidingWindows:
        """The sliding windows used to compute signals."""
        return SlidingWindows(self.window, self.slide)

    @property
    def formula(self) -> SignalFormula:
        """The signal formula with the configured weights and cutoffs."""
        return SignalFormula(
            sentiment_weight=self.sentiment_weight,
            momentum_weight=self.momentum_weight,
            cutoff=self.cutoff,
            strong_cutoff=self.strong_cutoff,
        )


DEFAULT_SETTINGS = Settings()
