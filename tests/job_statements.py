"""Map each job that can be expressed in plain SQL to its reference query."""

from tickertone.plans import (
    backtest,
    backtest_sql,
    dashboard,
    dashboard_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    messages,
    messages_sql,
    news,
    news_sql,
    peers,
    peers_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    signals,
    signals_sql,
    streams,
    streams_sql,
)

SQL_BY_JOB = {
    ingest.ingest_quotes: ingest_sql.POLLED_QUOTES,
    ingest.ingest_news: ingest_sql.FIRST_SEEN_ARTICLES,
    ingest.watched_bars: ingest_sql.WATCHED_BARS,
    ingest.complete_bars: ingest_sql.COMPLETE_BARS,
    ingest.latest_bars: ingest_sql.LATEST_BAR_PER_POLL,
    ingest.bar_momentum: ingest_sql.BAR_MOMENTUM,
    ingest.distinct_articles: ingest_sql.DISTINCT_ARTICLES,
    ingest.flatten_articles: ingest_sql.LISTED_ARTICLES,
    ingest.merge_news_sources: ingest_sql.MERGED_NEWS,
    ingest.upsert_bar_history: ingest_sql.SETTLED_BARS,
    ingest.resample_bars: ingest_sql.FIVE_MINUTE_BARS,
    messages.decode_quote_messages: messages_sql.DECODED_QUOTES,
    messages.decode_news_messages: messages_sql.DECODED_NEWS,
    messages.read_signals: messages_sql.DECODED_SIGNALS,
    messages.signal_revisions: messages_sql.LABEL_REVISIONS,
    messages.quarantine_messages: messages_sql.INVALID_MESSAGES,
    messages.late_message_audit: messages_sql.LATE_MESSAGES,
    messages.lost_message_ranges: messages_sql.OFFSET_GAPS,
    scoring.merge_lexicons: scoring_sql.MERGED_LEXICON,
    scoring.token_valences: scoring_sql.TOKEN_VALENCES,
    scoring.score_headlines: scoring_sql.HEADLINE_SCORES,
    scoring.polarity_shares: scoring_sql.HEADLINE_PROPORTIONS,
    scoring.score_corpus: scoring_sql.DOCUMENT_SCORES,
    scoring.score_phrases: scoring_sql.PHRASE_SCORES,
    scoring.score_with_model: scoring_sql.WORD_TABLE_SCORES,
    scoring.headline_summary_conflicts: scoring_sql.SUMMARY_CONFLICTS,
    scoring.evaluate_scorer: scoring_sql.SCORER_CONFUSION_MATRIX,
    scoring.lexicon_usage: scoring_sql.TERM_USAGE,
    scoring.approx_unscored_terms: scoring_sql.UNSCORED_TERMS,
    signals.market_signals: signals_sql.MARKET_SIGNALS,
    signals.polls_to_signals: signals_sql.POLLED_SIGNALS,
    signals.window_sentiment: signals_sql.SENTIMENT_WINDOWS,
    signals.window_quotes: signals_sql.QUOTE_WINDOWS,
    signals.fused_windows: signals_sql.FUSED_WINDOWS,
    signals.fusion_coverage: signals_sql.FUSION_COVERAGE,
    signals.tumbling_signals: signals_sql.TUMBLING_SIGNALS,
    signals.phrase_signal_changes: signals_sql.PHRASE_SIGNAL_CHANGES,
    streams.stream_market_signals: streams_sql.FINAL_SIGNALS,
    streams.stream_live_signals: streams_sql.LATEST_REVISIONS,
    streams.stream_signal_service: streams_sql.REVISED_AND_FINAL_SIGNALS,
    streams.stream_dashboard_buffer: dashboard_sql.RECENT_SIGNALS,
    streams.resume_market_signals: streams_sql.FINAL_SIGNALS_BY_RUN,
    streams.stream_ingest_quotes: ingest_sql.POLLED_QUOTES,
    streams.stream_dedup_news: streams_sql.DEDUPLICATED_NEWS,
    streams.stream_archive_quotes: streams_sql.ARCHIVED_QUOTES,
    streams.stream_window_sentiment: streams_sql.FINAL_SENTIMENT_WINDOWS,
    streams.stream_news_bursts: streams_sql.FINAL_BURSTS,
    streams.stream_priced_news: streams_sql.PRICED_NEWS,
    streams.stream_latest_signal: streams_sql.LATEST_MESSAGE_PER_TICKER,
    streams.stream_signal_alerts: streams_sql.LABEL_CHANGES,
    streams.stream_window_quotes: streams_sql.FINAL_QUOTE_WINDOWS,
    streams.stream_signal_history: streams_sql.PUBLISHED_HISTORY,
    streams.capture_topics: streams_sql.CAPTURED_MESSAGES,
    dashboard.recent_signals: dashboard_sql.RECENT_SIGNALS,
    dashboard.dashboard_cards: dashboard_sql.CARDS,
    dashboard.dashboard_trends: dashboard_sql.TREND_POINTS,
    dashboard.dashboard_feed: dashboard_sql.NUMBERED_FEED,
    dashboard.history_cards: dashboard_sql.HISTORY_CARDS,
    dashboard.history_trends: dashboard_sql.HISTORY_TREND_POINTS,
    history.compact_signal_history: history_sql.COMPACTED_HISTORY,
    history.upsert_signal_history: history_sql.REVISED_HISTORY,
    history.backfill_signal_history: history_sql.BACKFILLED_HISTORY,
    history.latest_signal: history_sql.LATEST_SIGNALS,
    history.relabel_signals: history_sql.RELABELLED_SIGNALS,
    history.signal_label_audit: history_sql.MISLABELLED_SIGNALS,
    history.signal_episodes: history_sql.SIGNAL_EPISODES,
    history.signal_transitions: history_sql.SIGNAL_TRANSITIONS,
    history.market_breadth: history_sql.MARKET_BREADTH,
    history.top_signals: history_sql.TOP_SIGNALS,
    history.sentiment_divergence: history_sql.SENTIMENT_DIVERGENCE,
    quality.validate_quotes: quality_sql.QUOTE_RULE_VIOLATIONS,
    quality.momentum_audit: quality_sql.MOMENTUM_MISMATCHES,
    quality.watchlist_coverage: quality_sql.WATCHLIST_COVERAGE,
    quality.quote_feed_gaps: quality_sql.QUOTE_GAPS,
    quality.stale_quote_runs: quality_sql.STALE_RUNS,
    backtest.signal_forward_returns: backtest_sql.FORWARD_RETURNS,
    backtest.signal_hit_rates: backtest_sql.HIT_RATES,
    backtest.signal_strategy_backtest: backtest_sql.STRATEGY_RESULTS,
    backtest.signal_weight_sweep: backtest_sql.WEIGHT_SWEEP,
    news.news_price_reaction: news_sql.PRICE_REACTIONS,
    news.publisher_scorecard: news_sql.PUBLISHER_SCORECARD,
    news.sentiment_lead_lag: news_sql.LEAD_LAG_CORRELATIONS,
    news.daily_ticker_summary: news_sql.DAILY_SUMMARY,
    news.decayed_sentiment: news_sql.DECAYED_SENTIMENT,
    news.syndicated_stories: news_sql.SYNDICATED_STORIES,
    news.article_sightings: news_sql.ARTICLE_TRACES,
    peers.ticker_comentions: peers_sql.TICKER_PAIRS,
    peers.ticker_news_groups: peers_sql.TICKER_GROUPS,
    peers.sentiment_spillover: peers_sql.PROPAGATED_SENTIMENT,
}
