"""Resolve "not modified" revisit records in a web archive to their original payloads.

When a server returns 304, a crawler stores only the headers. The payload comes from the latest
earlier full response for the same URL, provided their validators match, and the stored headers are
updated following the HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).

The as-of join uses only URLs and timestamps, and splits heavily crawled URLs to limit skew.
Payloads are shuffled once, when they are joined to the revisits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import with_pushdown_barrier
from tickertone.llm.warc import canonical_url, get_header
from tickertone.operators.keyed import last_per_key, lookup_join
from tickertone.operators.ordered import with_preceding_aggregate
from tickertone.session import materialize

# Headers that apply to a single connection. Any header listed in `Connection` is also hop-by-hop.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

# Headers that describe the stored payload, so a response without a body cannot update them.
PAYLOAD_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_ORIGINAL_KEY = ["canonical_url", "original_date"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in `records`, the output of `warc.parse_records`.

    A revisit has the server-not-modified profile, or is a response with status 304. Its original is
    the latest strictly earlier, non-truncated response with status 200, with ties broken by the
    greatest `record_id`. The result has the revisit's `record_id`, `url`, `canonical_url` and
    `date`, the `original_id` and `original_date`, and an `outcome`:

    - "resolved": the validators match. Only these rows have merged `headers` and a `payload`.
    - "mismatch": the first comparable validator differs. The order of precedence is payload digest,
      ETag, then Last-Modified.
    - "unverified": the two records have no validator in common.
    - "no_original": there is no earlier full response, or the revisit has no URL or date.

    Duplicate revisits each produce a row, while duplicate responses do not affect the result. Other
    records and columns are ignored. The result is empty if there are no revisits.
    """
    record_type = F.col("type")
    status = F.col("status")
    is_full = (
        (record_type == "response")
        & (status == 200)
        & ~F.col("truncated").eqNullSafe(True)
    )
    is_revisit = F.when(
        record_type == "revisit", F.col("profile").endswith("/server-not-modified")
    ).when(record_type == "response", status == 304)
    join_keys = ["canonical_url", "date"]
    content_cols = ["record_id", "payload_digest", "headers"]
    normalized_url = canonical_url(F.col("url"))
    index = materialize(
        records.select(
            normalized_url.alias("canonical_url"),
            "date",
            is_full.alias("is_full"),
            F.when(is_revisit, F.struct("url", *content_cols)).alias("revisit"),
        )
    )
    revisits = index.dropna(subset="revisit").select(*join_keys, "revisit")
    matched = materialize(lookup_join(revisits, _find_original_dates(index), join_keys))
    responses = records.filter(is_full).select(
        with_pushdown_barrier(
            canonical_url=normalized_url, original_date=F.col("date")
        ),
        F.struct(*content_cols, "payload").alias("original"),
    )

    revisit = F.col("revisit")
    original = F.col("original")
    outcome = F.when(original.isNull(), "no_original").otherwise(
        _validation_status(revisit, original)
    )
    is_resolved = F.col("outcome") == "resolved"
    return (
        _join_originals(matched, responses)
        .select("*", with_pushdown_barrier(outcome=outcome))
        .select(
            "revisit.record_id",
            "revisit.url",
            *join_keys,
            "outcome",
            original["record_id"].alias("original_id"),
            "original_date",
            F.when(is_resolved, _merged(original["headers"], revisit["headers"])).alias(
                "headers"
            ),
            F.when(is_resolved, original["payload"]).alias("payload"),
        )
    )


def _find_original_dates(index: DataFrame) -> DataFrame:
    """Find the preceding `original_date` per URL and date, and whether its responses are `tied`."""
    response_counts = materialize(
        index.dropna(subset=["canonical_url", "date"])
        .filter(F.col("is_full") | F.col("revisit").isNotNull())
        .groupBy("canonical_url", "date")
        .agg(F.count_if("is_full").alias("responses"))
    )
    num_responses = F.col("responses")
    crawl = F.struct(
        F.col("date").alias("original_date"), (num_responses > 1).alias("tied")
    )
    crawls = response_counts.withColumn("crawl", F.when(num_responses > 0, crawl))
    with_latest = with_preceding_aggregate(
        crawls, ["canonical_url"], ["date"], F.max, "crawl", "latest"
    )
    return with_latest.select("canonical_url", "date", "latest.*")


def _join_originals(matched: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each revisit to its original response. Only ties need a second shuffle to deduplicate."""
    is_tied = F.col("tied").eqNullSafe(True)
    tied = matched.filter(is_tied)
    candidates = lookup_join(
        responses, tied.select(_ORIGINAL_KEY).distinct(), _ORIGINAL_KEY, "left_semi"
    )
    joined = lookup_join(matched.filter(~is_tied), responses, _ORIGINAL_KEY)
    if tied.isEmpty():
        return joined
    return joined.unionByName(
        lookup_join(
            tied, last_per_key(candidates, _ORIGINAL_KEY, ["original"]), _ORIGINAL_KEY
        )
    )


def _validation_status(revisit: Column, original: Column) -> Column:
    def get_header_pair(name: str) -> list[Column]:
        return [get_header(record["headers"], name) for record in (revisit, original)]

    (new_etag, old_etag), (new_time, old_time) = get_header_pair(
        "etag"
    ), get_header_pair("last-modified")
    # A weak ETag on the revisit also matches its strong form, but a strong ETag must match exactly.
    etags_match = (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag))
    digests = [F.lower(record["payload_digest"]) for record in (revisit, original)]
    same_algorithm = F.substring_index(digests[0], ":", 1) == F.substring_index(
        digests[1], ":", 1
    )
    is_match = F.coalesce(
        F.when(same_algorithm, digests[0] == digests[1]),
        etags_match,
        new_time == old_time,
    )
    return (
        F.when(is_match, "resolved").when(~is_match, "mismatch").otherwise("unverified")
    )


def _merged(stored: Column, updates: Column) -> Column:
    """Merge the allowed `updates` into the `stored` headers, replacing all with the same name."""
    stored, updates = (F.coalesce(headers, F.array()) for headers in (stored, updates))
    connection = F.filter(
        updates, lambda header: F.lower(header["name"]) == "connection"
    )["value"]
    connection_options = F.regexp_extract_all(
        F.lower(F.array_join(connection, ",")), F.lit(r"[^,\s]+"), 0
    )
    excluded_names = F.concat(
        F.lit([*HOP_BY_HOP_HEADERS, *PAYLOAD_HEADERS]), connection_options
    )
    allowed_names = F.array_except(
        F.transform(updates["name"], F.lower), excluded_names
    )

    def merge(updated_names: Column) -> Column:
        def is_updated(header: Column) -> Column:
            return F.array_contains(updated_names, F.lower(header["name"]))

        unchanged = F.filter(stored, lambda header: ~is_updated(header))
        return F.concat(unchanged, F.filter(updates, is_updated))

    # Bind the names to a lambda argument so they are evaluated once rather than per header.
    return F.transform(F.array(allowed_names), merge)[0]
