"""Read and parse WARC records (ISO 28500) and the HTTP responses they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.columns import with_pushdown_barrier
from tickertone.llm.batches import limit_arrow_batch_size

# Query parameters that only track visitors and do not affect which page is returned.
TRACKING_PARAMETERS = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

_HEADER_TERMINATOR = "\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_RECORDS_PER_BATCH = 64

# Percent-encodings of unreserved characters: letters, digits, "-", ".", "_" and "~".
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^(3[0-9]|[46][1-9a-f]|[57][0-9a]|2[de]|5f|7e)"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at `path`, optionally gzip-compressed, into one row per `record`.

    Records are split by their declared length, so payload content is never mistaken for a record.
    Extra bytes between records are skipped, and a truncated file yields the records read up to that
    point. A task holds one raw file in memory and decompresses it one record at a time.
    """

    def split_records(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for content in (file for batch in file_batches for file in batch["content"]):
            records = _iter_records(content.as_buffer())
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                yield pa.record_batch({"record": chunk})

    limit_arrow_batch_size(spark)
    contents = spark.read.format("binaryFile").load(path).select("content")
    return contents.mapInArrow(split_records, "record binary")


def _iter_records(content: pa.Buffer) -> Iterator[bytes]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    with suppress(EOFError, gzip.BadGzipFile, zlib.error):
        for version_line in filter(lambda line: line.startswith(b"WARC/"), stream):
            header = b"".join([version_line, *takewhile(bytes.strip, stream), b"\r\n"])
            length_match = re.search(rb"(?im)^content-length:\s*(\d{1,9})\s*$", header)
            yield header + stream.read(int(length_match[1]) if length_match else 0)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the uncompressed WARC records in the binary column `record`.

    The result has `record_id`, `type`, `url`, `date`, `profile`, `payload_digest` and `truncated`,
    plus the HTTP response's `status`, `headers` (an array of `name` and `value` structs) and binary
    `payload`. Missing or malformed fields are null. A record shorter than its declared length is
    marked as truncated.
    """
    record = F.col("record")
    text = F.col("record").cast("string")
    with_headers = records.select(
        record,
        with_pushdown_barrier(
            head=F.substring_index(text, _HEADER_TERMINATOR, 1),
            heads=F.substring_index(text, _HEADER_TERMINATOR, 2),
        ),
    )

    def extract_field(name: str) -> Column:
        value = F.regexp_extract("head", rf"\n(?i:{name}):[ \t]*([^\r\n]*[^\s])", 1)
        return F.nullif(value, F.lit(""))

    block_start, payload_start = (
        F.octet_length(n) + len(_HEADER_TERMINATOR) for n in ("head", "heads")
    )
    block_end = F.try_add(block_start, extract_field("Content-Length").try_cast("int"))
    http_head = F.substr(F.col("heads").cast("binary"), block_start + 1).cast("string")
    status = F.regexp_extract(http_head, r"^HTTP/\S+ +(\d{3})", 1).try_cast("int")
    is_incomplete = F.coalesce(block_end > F.octet_length(record), F.lit(True))
    payload_size = F.greatest(F.try_subtract(block_end, payload_start), F.lit(0))
    return with_headers.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        F.lower(extract_field("WARC-Type")).alias("type"),
        F.btrim(extract_field("WARC-Target-URI"), F.lit("<>")).alias("url"),
        extract_field("WARC-Date").try_cast("timestamp").alias("date"),
        F.btrim(extract_field("WARC-Profile"), F.lit("<>")).alias("profile"),
        extract_field("WARC-Payload-Digest").alias("payload_digest"),
        (extract_field("WARC-Truncated").isNotNull() | is_incomplete).alias(
            "truncated"
        ),
        status.alias("status"),
        _parse_headers(http_head).alias("headers"),
        F.substr(record, payload_start + 1, payload_size).alias("payload"),
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching `name`, or null. `name` must be lowercase."""
    return F.get(F.filter(headers, lambda header: F.lower(header["name"]) == name), 0)[
        "value"
    ]


def _parse_headers(http_head: Column) -> Column:
    def parse_line(line: Column) -> Column:
        colon_pos = F.instr(line, ":")
        value = F.btrim(F.substr(line, colon_pos + 1), F.lit(" \t"))
        return F.struct(
            F.trim(F.left(line, colon_pos - 1)).alias("name"), value.alias("value")
        )

    lines = F.split(F.regexp_replace(http_head, r"\r\n[ \t]+", " "), "\r\n")
    return F.transform(
        F.filter(lines, lambda line, i: (i > 0) & line.contains(":")), parse_line
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to a canonical form based on RFC 3986. Return null for a blank URL.

    The scheme and host are lowercased. User info, default ports, dot segments, unnecessary
    percent-encoding, tracking parameters and the fragment are removed, and the remaining query
    parameters are sorted.
    """
    base_url = F.substring_index(F.trim(url), "#", 1)
    origin_pattern = r"^[^:/?]+://[^/?]*"
    origin = F.lower(F.regexp_extract(base_url, origin_pattern, 0))
    origin = F.regexp_replace(origin, r"(?<=://).*@|\.(?=(:\d*)?$)|:$", "")
    origin = F.regexp_replace(origin, r"^(http:.*):80$|^(https:.*):443$", "$1$2")
    path = _normalize_percent_encoding(
        F.regexp_extract(base_url, rf"(?:{origin_pattern})?([^?]*)", 1)
    )
    parameters = F.filter(
        F.split(
            _normalize_percent_encoding(F.regexp_extract(base_url, r"(?s)\?(.*)", 1)),
            "&",
        ),
        lambda parameter: (parameter != "") & ~parameter.rlike(TRACKING_PARAMETERS),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(
        base_url != "", F.concat_ws("?", F.concat(origin, _normalize_path(path)), query)
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column, index: Column) -> Column:
        hex_digits = F.left(part, F.lit(2))
        rest = F.substr(part, F.lit(3))
        return (
            F.when(index == 0, part)
            .when(
                part.rlike(_UNRESERVED_ESCAPE_PATTERN),
                F.concat(F.unhex(hex_digits).cast("string"), rest),
            )
            .when(
                part.rlike(r"^\p{XDigit}{2}"),
                F.concat(F.lit("%"), F.upper(hex_digits), rest),
            )
            .otherwise(F.concat(F.lit("%"), part))
        )

    return F.array_join(F.transform(F.split(text, "%"), normalize_escape), "")


def _normalize_path(path: Column) -> Column:
    """Return `path` as an absolute path with "." and ".." segments resolved."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, "/[^/]*$", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    # A trailing dot segment refers to a directory, so the result must end with a slash.
    terminated_path = F.regexp_replace(path, r"(/\.\.?)$", "$1/")
    return F.aggregate(
        F.split(F.regexp_replace(terminated_path, "^/", ""), "/"),
        F.lit(""),
        apply_segment,
    )
