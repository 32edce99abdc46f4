"""The co-mention graph of tickers that appear in the same articles.

A market-wide article can mention most tickers, so only `count_comentions`, which returns the pairs
themselves, expands every article into ticker pairs. Sentiment propagation generates no pairs, and
peer grouping generates them only for articles that a linear first pass leaves unresolved.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numbers import clamp
from tickertone.operators.graph import connected_components
from tickertone.operators.keyed import lookup_join
from tickertone.session import materialize

# An article's tickers are paired in blocks of about this size to spread the work across tasks.
TICKERS_PER_BLOCK = 128

# For deeper plans, adaptive query planning costs more than a checkpoint.
_CHECKPOINT_INTERVAL = 2


def build_article_ticker_pairs(articles: DataFrame) -> DataFrame:
    """Return distinct article-ticker pairs with tickers-per-article and articles-per-ticker counts."""
    mentions = (
        articles.dropna(subset="article_id").select("article_id", "ticker").distinct()
    )
    mentions = with_counts = materialize(mentions)
    for key, count_col in (
        ("article_id", "article_tickers"),
        ("ticker", "ticker_articles"),
    ):
        with_counts = lookup_join(
            with_counts, mentions.groupBy(key).agg(F.count("*").alias(count_col)), [key]
        )
    return with_counts


def _filter_shared_articles(mentions: DataFrame) -> DataFrame:
    return mentions.filter(F.col("article_tickers") > 1)


def count_comentions(
    mentions: DataFrame, block_tickers: int = TICKERS_PER_BLOCK
) -> DataFrame:
    """Compute the shared article count and Jaccard similarity (`overlap`) for each ticker pair.

    `mentions` is the output of `build_article_ticker_pairs`. Articles with identical ticker blocks
    are aggregated before the blocks are exploded into pairs.
    """
    block = F.pmod(
        F.xxhash64("ticker"), F.ceil(F.col("article_tickers") / block_tickers)
    )
    blocks = materialize(
        _filter_shared_articles(mentions)
        .groupBy("article_id", block.alias("block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("ticker", "ticker_articles"))).alias(
                "members"
            )
        )
    )
    num_partitions = int(mentions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_pairs = (
        blocks.select("article_id", "block", F.col("members").alias("rows"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), "block")))
        .join(blocks, ["article_id", "block"])
        .groupBy("rows", "members")
        .count()
        .repartition(num_partitions)
    )
    left, right = F.col("one"), F.col("other")
    ticker_pairs = (
        block_pairs.withColumn("diagonal", F.col("rows") == F.col("members"))
        .withColumn("one", F.explode("rows"))
        .withColumn("other", F.explode("members"))
        .filter(~F.col("diagonal") | (left < right))
        .groupBy(F.least(left, right).alias("a"), F.greatest(left, right).alias("b"))
        .agg(F.sum("count").alias("shared_articles"))
    )
    shared_count = F.col("shared_articles")
    union_count = F.col("a.ticker_articles") + F.col("b.ticker_articles") - shared_count
    return ticker_pairs.select(
        F.col("a.ticker").alias("ticker_a"),
        F.col("b.ticker").alias("ticker_b"),
        shared_count,
        (shared_count / union_count).alias("overlap"),
    )


def build_comention_edges(mentions: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) with the same connectivity as linking all tickers sharing two articles.

    The first pass pairs each ticker with the highest-degree ticker of each of its articles. This
    takes one row per mention and connects tickers that usually appear together. An article within
    a single resulting component cannot change connectivity, so only articles that span components
    are searched for more edges.
    """
    candidates = materialize(
        _filter_shared_articles(mentions).filter(F.col("ticker_articles") > 1)
    )
    max_degree_ticker = F.max(F.struct("ticker_articles", "ticker"))["ticker"].alias(
        "b"
    )
    star_edges = materialize(
        lookup_join(
            candidates,
            candidates.groupBy("article_id").agg(max_degree_ticker),
            ["article_id"],
        )
        .groupBy(F.col("ticker").alias("a"), "b")
        .count()
        .filter((F.col("count") > 1) & (F.col("a") != F.col("b")))
        .drop("count")
    )
    components = find_connected_components(
        candidates.select("ticker").distinct(), star_edges
    )
    component = F.struct("group_size", "group_ticker")
    with_components = lookup_join(candidates, components, ["ticker"])
    bound_aggs = F.min(component).alias("least"), F.max(component).alias("main")
    component_bounds = with_components.groupBy("article_id").agg(*bound_aggs)
    spanning = lookup_join(with_components, component_bounds, ["article_id"]).filter(
        F.col("least") != F.col("main")
    )
    return star_edges.union(
        _find_four_cycle_edges(
            spanning.withColumn("in_main", component == F.col("main"))
        )
    )


def _find_four_cycle_edges(mentions: DataFrame) -> DataFrame:
    """Find edges connecting tickers that share two articles, unless both are `in_main` for them.

    Two tickers with two articles in common form a 4-cycle. Following Chiba and Nishizeki,
    "Arboricity and Subgraph Listing Algorithms", 1985, each cycle is found from its highest-degree
    vertex. For n mentions this produces O(n ** 1.5) rows in the worst case.
    """

    def build_vertex(degree_col: str, is_ticker: bool, name_col: str):
        return F.struct(
            F.col(degree_col).alias("degree"),
            F.lit(is_ticker).alias("is_ticker"),
            F.col(name_col).alias("name"),
        )

    endpoints = build_vertex("ticker_articles", True, "ticker"), build_vertex(
        "article_tickers", False, "article_id"
    )
    edges = materialize(
        mentions.select(
            F.greatest(*endpoints).alias("start"),
            F.least(*endpoints).alias("via"),
            "in_main",
        )
    )
    second_hops = edges.toDF("via", "end", "tied").union(
        edges.select("via", "start", "in_main")
    )
    starts_at_ticker = F.col("start.is_ticker")
    starts_in_main = starts_at_ticker & F.col("in_main")
    paths = materialize(
        edges.filter(~starts_in_main)
        .join(second_hops, "via")
        .union(
            edges.filter(starts_in_main).join(second_hops.filter(~F.col("tied")), "via")
        )
        .filter(F.col("end") < F.col("start"))
        .select("start", "via", "end")
    )
    four_cycles = (
        paths.groupBy("start", "end")
        .agg(F.min("via.name").alias("anchor"), F.count("*").alias("paths"))
        .filter(F.col("paths") > 1)
    )
    ticker_edges = lookup_join(paths, four_cycles, ["start", "end"], "inner").select(
        F.when(starts_at_ticker, F.col("start.name"))
        .otherwise(F.col("via.name"))
        .alias("a"),
        F.when(starts_at_ticker, F.col("end.name"))
        .otherwise(F.col("anchor"))
        .alias("b"),
    )
    return ticker_edges.distinct()


def find_connected_components(tickers: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct ticker with the minimum ticker and size of its connected component."""
    nodes = materialize(
        tickers.select("ticker", F.monotonically_increasing_id().alias("node"))
    )
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, nodes.toDF(endpoint, f"{endpoint}_node"), [endpoint], "inner"
        )
    components = connected_components(edges.select("a_node", "b_node"))
    members = nodes.join(components, "node", "left").select(
        "ticker", F.coalesce("component", "node").alias("group")
    )
    component_stats = members.groupBy("group").agg(
        F.min("ticker").alias("group_ticker"), F.count("*").alias("group_size")
    )
    return lookup_join(members, component_stats, ["group"]).drop("group")


def propagate_sentiment(
    scores: DataFrame, mentions: DataFrame, iterations: int = 10, damping: float = 0.5
) -> DataFrame:
    """Add `spread_sentiment` by iteratively blending `own_sentiment` with the peer mean.

    `damping` is the weight of the peer mean, in which peers are weighted by shared article count.
    A ticker's weighted sum over its peers equals the sum of all ticker values across its articles,
    minus its own value once per article. Each iteration therefore sums values per hub (an article
    or a ticker's self-loop) and distributes the weighted sums back to the tickers.
    """
    shared_mentions = _filter_shared_articles(mentions)
    degrees = shared_mentions.groupBy("ticker").agg(
        F.count("*").alias("articles"),
        F.sum(F.col("article_tickers") - 1).alias("peers"),
    )
    edge_weight = damping / F.col("peers")
    article_edges = lookup_join(shared_mentions, degrees, ["ticker"]).select(
        "ticker",
        F.concat(F.lit("article "), "article_id").alias("hub"),
        edge_weight.alias("share"),
    )
    self_loops = scores.join(degrees, "ticker", "left").select(
        "ticker",
        F.concat(F.lit("ticker "), "ticker").alias("hub"),
        F.coalesce(-edge_weight * F.col("articles"), F.lit(damping)).alias("share"),
        "own_sentiment",
    )
    edges = materialize(self_loops.unionByName(article_edges, allowMissingColumns=True))

    scores = edges.dropna(subset="own_sentiment").select("ticker", "own_sentiment")
    values = scores.toDF("ticker", "value")
    next_value = (1 - damping) * F.sum("own_sentiment") + F.sum(
        F.col("share") * F.col("hub_sum")
    )
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            values = materialize(values)
        edge_values = lookup_join(edges, values, ["ticker"], "inner")
        hub_sums = edge_values.groupBy("hub").agg(F.sum("value").alias("hub_sum"))
        values = (
            lookup_join(edges, hub_sums, ["hub"], "inner")
            .groupBy("ticker")
            .agg(next_value.alias("value"))
        )
    return scores.join(values, "ticker").select(
        *scores.columns, clamp(F.col("value"), 1.0).alias("spread_sentiment")
    )
