"""DuckDB SQL reference queries for the jobs in `peers`, using explicit ticker pairs."""

from tickertone.plans.common_sql import mean_compound
from tickertone.plans.ingest_sql import LISTED_ARTICLES
from tickertone.plans.scoring_sql import build_scored_news_query

TICKER_PAIRS = f"""
    WITH listed AS (
        SELECT *, count(*) OVER (PARTITION BY ticker) AS articles
        FROM (SELECT DISTINCT ticker, article_id FROM ({LISTED_ARTICLES})
              WHERE article_id IS NOT NULL))
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_articles,
           count(*) / (a.articles + b.articles - count(*)) AS overlap
    FROM listed a JOIN listed b ON a.article_id = b.article_id AND a.ticker < b.ticker
    GROUP BY a.ticker, b.ticker, a.articles, b.articles"""

_NEIGHBOURS = f"""
    SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS peer,
           shared_articles
    FROM ({TICKER_PAIRS})"""

TICKER_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED (FROM ({_NEIGHBOURS}) WHERE shared_articles >= 2),
    reach(ticker, other) AS (
        SELECT DISTINCT ticker, ticker FROM news_polls
        UNION SELECT reach.ticker, peer FROM reach JOIN links ON links.ticker = other)
    SELECT ticker, min(other) AS group_ticker, count(*) AS group_size FROM reach GROUP BY ticker"""

_LISTED_HEADLINES = f"""
    SELECT row_number() OVER () AS seq, *
    FROM (SELECT DISTINCT ticker, headline FROM ({LISTED_ARTICLES}))"""

PROPAGATED_SENTIMENT = f"""
    WITH RECURSIVE own AS MATERIALIZED (
        SELECT ticker, {mean_compound()} AS own_sentiment
        FROM ({build_scored_news_query(_LISTED_HEADLINES)}) GROUP BY ticker),
    links AS MATERIALIZED (
        SELECT ticker, own_sentiment, coalesce(peer, ticker) AS peer,
               coalesce(shared_articles, 1) AS weight
        FROM own LEFT JOIN ({_NEIGHBOURS}) USING (ticker)),
    spread(step, ticker, own_sentiment, spread_sentiment) AS (
        SELECT 0, ticker, own_sentiment, own_sentiment FROM own
        UNION ALL
        SELECT step + 1, links.ticker, links.own_sentiment,
               links.own_sentiment / 2 + sum(weight * spread_sentiment) / sum(weight) / 2
        FROM spread JOIN links ON peer = spread.ticker WHERE step < 10
        GROUP BY step, links.ticker, links.own_sentiment)
    SELECT ticker, own_sentiment, spread_sentiment FROM spread WHERE step = 10"""
