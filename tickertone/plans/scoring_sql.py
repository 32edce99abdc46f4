"""DuckDB SQL equivalents of the jobs in `scoring`, using one row per token."""

from tickertone.operators.lexicon import FINANCE_TERMS
from tickertone.plans.common_sql import VALID_LABELS, WHITESPACE_PATTERN, utc_date

_FINANCE_ROWS = ", ".join(
    f"('{term}', {valence}e0)" for term, valence in FINANCE_TERMS.items()
)

MERGED_LEXICON = f"""
    WITH finance(term, valence) AS (VALUES {_FINANCE_ROWS})
    SELECT term, valence, 'finance' AS origin FROM finance
    UNION ALL
    SELECT term, arg_max(valence, line_no), 'base' FROM base_lexicon
    WHERE isfinite(valence) AND term NOT IN (SELECT term FROM finance) GROUP BY term"""

HEADLINES = "SELECT seq AS id, headline AS text FROM market_news"


def build_tokens_query(text_query: str) -> str:
    """Build SQL that tokenizes (`id`, `text`) rows into (`id`, `pos`, `token`, `term`) rows."""
    return f"""
        WITH pieces AS (
            SELECT id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
            FROM (SELECT id, regexp_split_to_array(text, '{WHITESPACE_PATTERN}') AS parts FROM ({text_query}))),
        stripped AS (
            SELECT *, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS token
            FROM pieces)
        SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY place) - 1 AS INTEGER) AS pos,
               token, lower(token) AS term
        FROM stripped WHERE length(token) >= 2"""


def build_valences_query(text_query: str, phrases: bool = False) -> str:
    """Build SQL for each token's lexicon valence (`listed`) and adjusted `valence`, 0 if unmatched."""
    return rf"""
        WITH lexicon AS ({MERGED_LEXICON}),
        words AS (
            SELECT *, term || ' ' || lead(term) OVER (PARTITION BY id ORDER BY pos) AS pair,
                   regexp_matches(token, '\p{{Lu}}')
                       AND NOT regexp_matches(token, '\p{{Ll}}') AS loud,
                   CASE WHEN term IN ('very', 'really', 'extremely', 'highly', 'hugely', 'sharply',
                                      'substantially') THEN 0.293e0
                        WHEN term IN ('slightly', 'somewhat', 'marginally', 'barely', 'hardly',
                                      'partly') THEN -0.293e0 ELSE 0e0 END AS degree,
                   if(term IN ('not', 'never', 'none', 'nor', 'neither', 'without', 'cannot')
                      OR suffix(term, 'n''t'), -0.74e0, 1e0) AS flip
            FROM ({build_tokens_query(text_query)})),
        matched AS (
            SELECT words.*, single.valence AS word_valence, phrase.valence AS phrase_valence,
                   {phrases} AND (pos - coalesce(max(if(phrase.term IS NULL, pos, NULL)) OVER (
                       PARTITION BY id ORDER BY pos), -1)) % 2 = 1 AS opens_phrase
            FROM words LEFT JOIN lexicon single ON single.term = words.term
                       LEFT JOIN lexicon phrase ON phrase.term = words.pair),
        context AS (
            SELECT id, pos, term, opens_phrase,
                   CASE WHEN opens_phrase THEN phrase_valence
                       WHEN lag(opens_phrase) OVER line THEN 0
                        ELSE coalesce(word_valence, 0) END AS listed,
                   if(loud AND NOT bool_and(loud) OVER whole, 0.733e0, 0e0)
                       + lag(degree, 1, 0) OVER line + 0.95e0 * lag(degree, 2, 0) OVER line
                       + 0.9e0 * lag(degree, 3, 0) OVER line AS gain,
                   lag(flip, 1, 1) OVER line * lag(flip, 2, 1) OVER line
                       * lag(flip, 3, 1) OVER line AS flips,
                   min(if(term = 'but', pos, NULL)) OVER whole AS but
            FROM matched WINDOW line AS (PARTITION BY id ORDER BY pos), whole AS (PARTITION BY id))
        SELECT id, pos, term, opens_phrase, listed,
               (abs(listed) + gain) * sign(listed) * flips
                   * CASE WHEN pos < but THEN 0.5e0 WHEN pos > but THEN 1.5e0
                       ELSE 1e0 END AS valence
        FROM context"""


def build_scores_query(text_query: str, phrases: bool = False) -> str:
    """Build SQL for the compound score, label, sentiment proportions and phrase count per `id`."""
    return f"""
        WITH sums AS (
            SELECT id, sum(valence) AS total, count_if(opens_phrase) AS phrase_count,
                   sum(if(valence > 1e-9, valence + 1, 0)) AS up,
                   sum(if(valence < -1e-9, 1 - valence, 0)) AS down,
                   count_if(abs(valence) <= 1e-9) AS flat
            FROM ({build_valences_query(text_query, phrases)}) GROUP BY id),
        marks AS (
            SELECT id, len(string_split(text, '!')) - 1 AS cries,
                   len(string_split(text, '?')) - 1 AS asks,
                   least(cries, 4) * 0.292e0
                       + CASE WHEN asks > 3 THEN 0.96e0 WHEN asks > 1 THEN asks * 0.18e0
                           ELSE 0 END AS gain
            FROM ({text_query})),
        stressed AS (
            SELECT id, phrase_count, flat,
                   if(abs(total) > 1e-9, total + sign(total) * gain, 0e0) AS s,
                   up + if(up - down > 1e-9, gain, 0) AS plus,
                   down + if(down - up > 1e-9, gain, 0) AS minus
            FROM marks LEFT JOIN sums USING (id))
        SELECT id, CAST(coalesce(phrase_count, 0) AS INTEGER) AS phrase_count,
               round(s / sqrt(s * s + 15), 4) AS compound,
               CASE WHEN compound >= 0.15e0 THEN 'bullish' WHEN compound <= -0.15e0 THEN 'bearish'
                    ELSE 'neutral' END AS label,
               coalesce(round(plus / (plus + minus + flat) + 1e-9, 3), 0) AS positive,
               coalesce(round(minus / (plus + minus + flat) + 1e-9, 3), 0) AS negative,
               coalesce(round(flat / (plus + minus + flat) + 1e-9, 3), 1) AS neutral
        FROM stressed"""


def build_scored_news_query(news_query: str, phrases: bool = False) -> str:
    """Build SQL that adds each headline's `compound` score to `news_query`; `seq` must be unique."""
    scores_query = build_scores_query(
        "SELECT seq AS id, headline AS text FROM unscored", phrases
    )
    return f"""
        WITH unscored AS MATERIALIZED ({news_query})
        SELECT unscored.*, compound FROM unscored JOIN ({scores_query}) ON id = seq"""


SCORED_NEWS = build_scored_news_query("FROM market_news")

TOKEN_VALENCES = f"""
    SELECT id AS seq, pos, term, valence FROM ({build_valences_query(HEADLINES)}) WHERE listed <> 0"""

HEADLINE_SCORES = (
    f"SELECT id AS seq, compound, label FROM ({build_scores_query(HEADLINES)})"
)

HEADLINE_PROPORTIONS = f"SELECT id AS seq, positive, negative, neutral FROM ({build_scores_query(HEADLINES)})"

DOCUMENT_SCORES = f"""
    SELECT id AS doc_id, compound, label, positive, negative, neutral
    FROM ({build_scores_query("SELECT doc_id AS id, text FROM documents")})"""

PHRASE_SCORES = f"""
    SELECT id AS seq, phrase_count, compound, label FROM ({build_scores_query(HEADLINES, phrases=True)})"""

WORD_TABLE_SCORES = f"""
    WITH words AS (
        SELECT seq, lower(unnest(regexp_extract_all(headline, '[A-Za-z]+'))) AS term
        FROM market_news),
    means AS (
        SELECT seq, avg(valence / 4) AS mean
        FROM words JOIN ({MERGED_LEXICON}) USING (term) GROUP BY seq)
    SELECT seq, if(abs(mean) > 1e-9, mean, 0e0) AS model_score
    FROM market_news LEFT JOIN means USING (seq)"""

SUMMARY_CONFLICTS = f"""
    SELECT seq, ticker, head.compound AS headline_compound, body.compound AS summary_compound
    FROM market_news
    JOIN ({build_scores_query(HEADLINES)}) head ON head.id = seq
    JOIN ({build_scores_query("SELECT seq AS id, summary AS text FROM market_news")}) body ON body.id = seq
    WHERE head.label <> body.label AND 'neutral' NOT IN (head.label, body.label)"""

LABELLED_HEADLINES = f"SELECT label_id AS id, headline AS text FROM ({VALID_LABELS})"

SCORER_CONFUSION_MATRIX = f"""
    WITH verdicts AS (
        SELECT 'words' AS scorer, id, label AS predicted FROM ({build_scores_query(LABELLED_HEADLINES)})
        UNION ALL SELECT 'phrases', id, label FROM ({build_scores_query(LABELLED_HEADLINES, phrases=True)})),
    cells AS (
        SELECT *, unnest(['bullish', 'bearish', 'neutral']) AS predicted FROM (
            SELECT *, unnest(['bullish', 'bearish', 'neutral']) AS label FROM (
                SELECT unnest(['words', 'phrases']) AS scorer))),
    counts AS (
        SELECT scorer, label, predicted, count(id) AS headlines
        FROM cells LEFT JOIN (FROM verdicts JOIN ({VALID_LABELS}) ON id = label_id)
            USING (scorer, label, predicted)
        GROUP BY ALL)
    SELECT *, headlines / nullif(sum(headlines) OVER (PARTITION BY scorer, label), 0) AS share
    FROM counts"""

TERM_USAGE = f"""
    SELECT term, origin, count(seq) AS hits, count(DISTINCT seq) AS headlines,
           count(DISTINCT ticker) AS tickers, avg(hit.valence) AS mean_valence
    FROM ({MERGED_LEXICON}) LEFT JOIN ({TOKEN_VALENCES}) hit USING (term)
    LEFT JOIN market_news USING (seq)
    GROUP BY ALL"""

UNSCORED_TERMS = f"""
    WITH dated AS (
        SELECT seq AS id, {utc_date("timestamp")} AS day,
               count(*) OVER (PARTITION BY day) AS day_headlines
        FROM market_news WHERE timestamp IS NOT NULL AND headline IS NOT NULL)
    SELECT day, term, day_headlines, count(DISTINCT id) AS headlines
    FROM dated JOIN ({build_tokens_query(HEADLINES)}) USING (id)
    WHERE term NOT IN (SELECT term FROM ({MERGED_LEXICON}))
    GROUP BY ALL HAVING headlines * 100 >= day_headlines"""
