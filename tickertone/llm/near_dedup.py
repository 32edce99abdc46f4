"""Near-duplicate detection with Order MinHash candidates and banded alignment verification.

A class is a connected component of verified near-duplicate pairs. A skewed bucket may hold a large
part of the corpus, so all-pairs comparison within a bucket is avoided:

1. Exact duplicates are collapsed first.
2. Each member of a bucket is aligned only with the bucket's most typical text.
3. Step 2 can miss a match in a bucket of three or more. A missed match matters only across classes,
   and requires a shared k-mer that is among the rarest of both texts (the prefix filter of
   Chaudhuri, Ganti and Kaushik, 2006). All such pairs are aligned too, so no bucket is ever capped.

If step 3 yields many pairs, sampled passes merge most classes first. Many pairs remain only when
many texts each contain most of one template without being near duplicates. Only texts that share a
bucket with another text are read a second time or shuffled.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm.order_minhash import ROUNDING_TOLERANCE, OrderMinHash
from tickertone.llm.rows import pack_columns, unpack_columns
from tickertone.operators.graph import connected_components
from tickertone.operators.keyed import lookup_join
from tickertone.session import materialize

# Broadcast up to this many document keys (about 200 bytes each) to avoid shuffling the texts.
MAX_BROADCAST_KEYS = 500_000

# Approximate number of partners sampled per text and k-mer in each pass. The last is exhaustive.
_PARTNERS_BY_PASS = (32, 1024, math.inf)


def near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the minimum id in the class) and `class_size` for each row.

    Null text is treated as empty, so all texts without words form one class. Duplicate rows are
    preserved and count toward the size. `class_id` is null only if all ids in the class are null.
    Columns other than `doc_id` and `text` are ignored. Texts are compared without truncation, and
    empty input returns no rows.
    """
    sketches = _compute_sketches(docs, method)
    texts = _classify_texts(docs, sketches, method)
    classes = texts.groupBy("class").agg(
        F.min("key.doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    classes_by_digest = lookup_join(
        texts.select("key.digest", "class"), classes, ["class"]
    )
    classified_docs = lookup_join(
        sketches.select("key.*"), classes_by_digest, ["digest"]
    )
    return classified_docs.select("doc_id", "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row per class from `near_duplicate_classes`, preserving all columns.

    The row with the lowest `doc_id` is kept, with nulls last. Ties are broken by a hash of the
    text, and arbitrarily if both the id and the text are equal.
    """
    texts = _classify_texts(docs, _compute_sketches(docs, method), method)
    canonical_keys = texts.groupBy("class").agg(F.min("key").alias("key")).select("key")
    return unpack_columns(
        _lookup_by_key(pack_columns(docs, key=_key()), canonical_keys)
    )


def _key() -> Column:
    """Build a composite key from the document id and text digest that sorts null ids last."""
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("doc_id"), digest
    )


def _lookup_by_key(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join `df` to `keys_df` on `key`, keeping one row per key."""
    keys_df = materialize(keys_df)
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        keys_df = F.broadcast(keys_df)
    return df.join(keys_df, "key").dropDuplicates(["key"])


def _compute_sketches(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    return materialize(
        docs.select(_key().alias("key"), method.buckets("text").alias("buckets"))
    )


def _classify_texts(
    docs: DataFrame, sketches: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the minimum `key`, number of `copies` and `class` of each distinct text."""
    texts = materialize(
        sketches.groupBy("key.digest")
        .agg(
            F.min(F.struct("key", "buckets")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select(F.monotonically_increasing_id().alias("node"), "first.*", "copies")
    )
    members = _shared_buckets(texts)
    candidate_nodes = members.groupBy("node").agg(F.max("crowded").alias("crowded"))
    candidate_keys = texts.select("node", "key").join(candidate_nodes, "node")
    candidates = materialize(
        _lookup_by_key(docs.select(_key().alias("key"), "text"), candidate_keys).drop(
            "key"
        )
    )
    prefixes = _prefix_kmers(candidates.filter("crowded"), method)

    classes = connected_components(
        _verify(_star_pairs(members, prefixes), candidates, method)
    )
    for sample_size in _PARTNERS_BY_PASS:
        postings = _cross_class_prefixes(_with_class(prefixes, classes))
        estimated_pairs = (
            postings.filter("seeks").agg(F.zeroifnull(F.sum("holders"))).first()[0]
        )
        can_verify_all = estimated_pairs <= prefixes.count()
        if estimated_pairs:
            pairs = _pairs_across_classes(
                postings, math.inf if can_verify_all else sample_size
            )
            classes = connected_components(
                classes.union(_verify(pairs, candidates, method))
            )
        if can_verify_all:
            break
    return _with_class(texts.drop("buckets"), classes)


def _with_class(df: DataFrame, classes: DataFrame) -> DataFrame:
    joined = df.join(classes, "node", "left")
    return joined.withColumn("class", F.coalesce("component", "node")).drop("component")


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """Return each `node` of each shared `bucket`, flagging buckets of 3 or more as `crowded`."""
    entries = texts.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members = entries.join(shared_buckets, "bucket")
    return materialize(
        members.select("node", "bucket", (F.col("count") > 2).alias("crowded"))
    )


def _prefix_kmers(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each text's prefix: the k-mers that could be the rarest shared with a near duplicate.

    A match requires `needed` shared k-mers, and `available` counts this k-mer and the more frequent
    ones. A text with an empty prefix has no near duplicate in `texts`. `typicality` is high when
    few of a text's k-mers are unique to it.
    """
    kmer_arrays = texts.select("node", method.labelled_kmers("text").alias("kmers"))
    kmers = kmer_arrays.withColumn("size", F.size("kmers")).select(
        "node", "size", F.explode_outer("kmers").alias("kmer")
    )
    shared_kmers = materialize(kmers.groupBy("kmer").count().filter(F.col("count") > 1))
    node_window = Window.partitionBy("node")
    ranked = kmers.join(shared_kmers, "kmer").select(
        "node",
        "kmer",
        F.row_number()
        .over(node_window.orderBy(F.desc("count"), "kmer"))
        .alias("available"),
        F.ceil(method.threshold * F.col("size") - ROUNDING_TOLERANCE).alias("needed"),
        (F.sum(1 - 1 / F.col("count")).over(node_window) / F.col("size")).alias(
            "typicality"
        ),
    )
    return materialize(ranked.filter(F.col("available") >= F.col("needed")))


def _star_pairs(members: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Pair each `node` that could have a match in a bucket with the most typical `partner` in it.

    A crowded text is paired only with its best partner, because the prefix filter finds its
    remaining matches.
    """
    node_typicality = prefixes.groupBy("node").agg(
        F.max("typicality").alias("typicality")
    )
    has_prefix = F.col("typicality").isNotNull()
    members = members.join(node_typicality, "node", "left")
    eligible_members = materialize(members.filter(~F.col("crowded") | has_prefix))
    centres = eligible_members.groupBy("bucket").agg(
        F.max(F.struct("typicality", "node")).alias("centre")
    )
    return (
        lookup_join(eligible_members, centres, ["bucket"])
        .filter(F.col("node") != F.col("centre.node"))
        .groupBy("node", F.when(~has_prefix, F.col("centre.node")))
        .agg(F.max("centre")["node"].alias("partner"))
        .select("node", "partner")
    )


def _cross_class_prefixes(prefixes: DataFrame) -> DataFrame:
    """Filter `prefixes` to k-mers found in multiple classes, adding their text count as `holders`.

    `seeks` flags the texts outside the k-mer's largest class. Only those probe for partners, so
    members of a large class are never joined to each other.
    """
    cross_class_kmers = (
        prefixes.groupBy("kmer", "class")
        .count()
        .groupBy("kmer")
        .agg(
            F.max_by("class", "count").alias("largest"),
            F.sum("count").alias("holders"),
            F.count("*").alias("classes"),
        )
        .filter(F.col("classes") > 1)
    )
    postings = lookup_join(prefixes, cross_class_kmers, ["kmer"], "inner")
    return materialize(postings.withColumn("seeks", F.col("class") != F.col("largest")))


def _pairs_across_classes(postings: DataFrame, sample_size: float) -> DataFrame:
    """Return cross-class pairs passing the prefix filter, with ~`sample_size` partners per k-mer."""
    left, right = F.col("one"), F.col("other")
    node_struct = F.struct("node", "class", "seeks", "available", "needed")
    uniform_hash = F.xxhash64("node") / 2.0**64 + 0.5
    sampled = postings.filter(uniform_hash * F.col("holders") <= sample_size).select(
        "kmer", node_struct.alias("other")
    )
    return (
        postings.filter("seeks")
        .select("kmer", node_struct.alias("one"))
        .join(sampled, "kmer")
        .filter(~right["seeks"] | (left["class"] < right["class"]))
        .filter(
            (left["available"] >= right["needed"])
            & (right["available"] >= left["needed"])
        )
        .select(left["node"].alias("node"), right["node"].alias("partner"))
        .distinct()
    )


def _verify(pairs: DataFrame, candidates: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the `pairs` whose texts meet the similarity threshold."""
    for side in ("node", "partner"):
        pairs = lookup_join(
            pairs, candidates.select("node", "text").toDF(side, f"{side}_text"), [side]
        )
    is_match = method.similarity("node_text", "partner_text").isNotNull()
    return pairs.filter(is_match).select("node", "partner")
