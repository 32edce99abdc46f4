"""DuckDB SQL reference queries for the jobs in `messages`."""

from tickertone.plans.common_sql import HAS_TICKER_AND_TIMESTAMP


def _build_json_body_query(table: str) -> str:
    return f"""
        SELECT *, CASE WHEN json_valid(text)
                       THEN if(json_type(text) = 'OBJECT', text, NULL) END AS body
        FROM (SELECT *, try(decode(value)) AS text FROM {table})"""


def _extract_json_strings(*names: str) -> str:
    return ", ".join(
        f"json_extract_string(body, '$.{name}') AS \"{name}\"" for name in names
    )


def _time(name: str) -> str:
    text = f"json_extract_string(body, '$.{name}')"
    return rf"""
        CASE WHEN regexp_matches({text}, '^\d{{4}}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)$')
             THEN try_cast({text} AS TIMESTAMPTZ)
             WHEN regexp_matches({text}, '^\d{{4}}-\d\d-\d\d([T ][\d:.]+)?$')
             THEN timezone('UTC', try_cast({text} AS TIMESTAMP)) END"""


def _extract_json_doubles(*names: str, quoted: str = "'NaN'") -> str:
    return ", ".join(
        f"""
        CASE WHEN json_type(body, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
               OR json_extract_string(body, '$.{name}') IN ({quoted})
             THEN try_cast(json_extract_string(body, '$.{name}') AS DOUBLE) END AS "{name}" """
        for name in names
    )


DECODED_QUOTES = f"""
    SELECT seq, {_extract_json_strings("ticker")}, {_time("timestamp")} AS timestamp,
           {_extract_json_doubles("open", "high", "low", "close")},
           CASE WHEN json_type(body, '$.volume') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(body, '$.volume') AS BIGINT) END AS volume,
           {_extract_json_doubles("momentum_pct")}
    FROM ({_build_json_body_query("quote_messages")})"""

DECODED_NEWS = f"""
    SELECT seq, {_extract_json_strings("ticker")}, {_time("timestamp")} AS timestamp,
           {_extract_json_strings("headline", "summary", "publisher", "link")}
    FROM ({_build_json_body_query("news_messages")})"""

_SIGNAL_NUMERIC_FIELDS = _extract_json_doubles(
    "avg_sentiment",
    "last_close",
    "avg_momentum_pct",
    quoted="'NaN', 'Infinity', '-Infinity'",
)

DECODED_SIGNALS = f"""
    SELECT * FROM (
        SELECT seq, {_extract_json_strings("ticker")}, {_time("window_start")} AS window_start,
               {_time("window_end")} AS window_end,
               {_SIGNAL_NUMERIC_FIELDS}, {_extract_json_strings("signal")}
        FROM ({_build_json_body_query("signal_messages")}))
    WHERE ticker IS NOT NULL AND window_start IS NOT NULL"""

STREAMED_QUOTES = f"SELECT * FROM ({DECODED_QUOTES}) WHERE {HAS_TICKER_AND_TIMESTAMP}"

STREAMED_NEWS = f"SELECT * FROM ({DECODED_NEWS}) WHERE {HAS_TICKER_AND_TIMESTAMP}"

INVALID_MESSAGES = f"""
    WITH messages AS (
        SELECT 'quotes' AS topic, *, {_time("timestamp")} AS time FROM ({_build_json_body_query("quote_messages")})
        UNION ALL SELECT 'news', *, {_time("timestamp")} FROM ({_build_json_body_query("news_messages")})
        UNION ALL SELECT 'signals', *, {_time("window_start")} FROM ({_build_json_body_query("signal_messages")}))
    SELECT topic, seq,
           CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
                WHEN body IS NULL THEN 'malformed'
                WHEN json_extract_string(body, '$.ticker') IS NULL THEN 'no_ticker'
                WHEN time IS NULL THEN 'no_time' END AS reason,
           CAST(coalesce(octet_length(value), 0) AS INTEGER) AS value_bytes
    FROM messages WHERE reason IS NOT NULL"""

LATE_MESSAGES = f"""
    WITH records AS (
        SELECT 'quotes' AS topic, seq, ticker, timestamp FROM ({STREAMED_QUOTES})
        UNION ALL SELECT 'news', seq, ticker, timestamp FROM ({STREAMED_NEWS})),
    seen AS (
        SELECT *, max(timestamp) OVER (
            PARTITION BY topic ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
        FROM records),
    ends AS (
        SELECT *, time_bucket(INTERVAL 1 MINUTE, timestamp) + to_minutes(unnest(range(1, 6)))
                   AS ending
        FROM seen WHERE timestamp < newest_seen - INTERVAL 2 MINUTE)
    SELECT topic, seq, ticker, timestamp, newest_seen,
           CAST(count_if(ending <= newest_seen - INTERVAL 2 MINUTE) AS INTEGER) AS closed_windows
    FROM ends GROUP BY ALL"""

OFFSET_GAPS = """
    WITH messages AS (
        SELECT 'quotes' AS topic, * FROM quote_messages
        UNION ALL SELECT 'news', * FROM news_messages
        UNION ALL SELECT 'signals', * FROM signal_messages)
    SELECT topic, partition_no, lag(record_offset) OVER log + 1 AS first_missing,
           record_offset - 1 AS last_missing,
           record_offset - lag(record_offset) OVER log - 1 AS missing,
           lag(appended_at) OVER log AS stopped_at, appended_at AS resumed_at
    FROM messages
    WINDOW log AS (PARTITION BY topic, partition_no ORDER BY record_offset, seq)
    QUALIFY missing > 0"""

LABEL_REVISIONS = f"""
    WITH labelled AS (
        SELECT *, signal <> lag(signal) OVER (
            PARTITION BY ticker, window_start ORDER BY seq) AS changes
        FROM ({DECODED_SIGNALS}) JOIN signal_messages USING (seq) WHERE signal IS NOT NULL)
    SELECT ticker, window_start, count(*) AS messages,
           arg_min(signal, seq) AS first_signal, arg_max(signal, seq) AS last_signal,
           count(*) FILTER (changes) AS label_changes,
           arg_min(appended_at, seq) AS first_published_at,
           arg_max(appended_at, seq) FILTER (changes IS NOT FALSE) AS settled_at
    FROM labelled GROUP BY ticker, window_start"""
