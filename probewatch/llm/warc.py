"""A content-addressed web archive.

A WARC record is split into its `head`, the exact bytes of its WARC and HTTP headers, and its
`payload`. Payloads are deduplicated and keyed by SHA-256 digest; headers are stored in a separate
table. Reads join the two tables to reconstruct the records byte for byte.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    lit,
    lpad,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    replace,
    sha1,
    struct,
    substring,
    substring_index,
    translate,
    when,
)

from probewatch.errors import ReconciliationError
from probewatch.llm.support.frames import content_digest, or_empty
from probewatch.operators.joins import skew_safe_join
from probewatch.storage.scratch import materialize, scratch_scope
from probewatch.storage.store import Store

# WARC 1.1 format constants, and the mapping from Spark's radix-32 digits to RFC 4648 Base32.
_CRLF = "\r\n"
_RECORD_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RADIX_32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_PAGE_ID_FIELD = "Page-ID"
_UNKNOWN_TIME = datetime.fromtimestamp(0, UTC)


class WebArchive:
    """A directory-backed archive whose header and payload tables are updated atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path)

    def add_pages(
        self,
        pages: DataFrame,
        captured_at: datetime = _UNKNOWN_TIME,
        min_revisit_bytes: int = 0,
    ) -> None:
        """Archive one record per row of `page_id`, `url` and `html`; other columns are ignored.

        Within a call, pages with identical payloads of at least `min_revisit_bytes` are
        deduplicated: the smallest id becomes the response record and the rest, including duplicate
        rows, become revisit records. Null ids sort last, a null `html` is an empty payload, and a
        missing `url` defaults to `about:blank`. Empty input adds no records.
        """
        pages = pages.select(
            "page_id", "url", or_empty("html").cast("binary").alias("payload")
        )
        with scratch_scope():
            # Materialize so that the non-deterministic record ids are stable across references.
            captures = materialize(
                pages.select(
                    "page_id",
                    "url",
                    concat(lit("<urn:uuid:"), expr("uuid()"), lit(">")).alias(
                        "record_id"
                    ),
                    content_digest(col("payload")).alias("address"),
                    sha1("payload").alias("sha1"),
                    octet_length("payload").alias("payload_bytes"),
                )
            )
            head = _build_record_head(captured_at, min_revisit_bytes)
            heads = _with_first_capture(captures).select(head.alias("head"), "address")
            self._append(heads, pages.select("payload"))

    def add_records(self, records: DataFrame) -> None:
        """Archive existing records from `head` and `payload` columns, treating nulls as empty.

        For a revisit record, `payload` is the payload of the record it refers to.
        """
        head, payload = (coalesce(name, lit(b"")) for name in ("head", "payload"))
        heads = records.select(
            head.alias("head"), content_digest(payload).alias("address")
        )
        self._append(heads, records.select(payload.alias("payload")))

    def records(self) -> DataFrame:
        """Return `head`, `payload` and `record` (the full original bytes) for every record.

        Reading fails if a payload is missing or no longer matches its digest.
        """
        snapshot = self.store.snapshot()
        digest_matches = content_digest(col("payload")) == col("address")
        payloads = snapshot.read("payloads").filter(digest_matches)
        payload_error = raise_error(
            concat(lit("missing or damaged payload "), F.hex("address"))
        )
        joined = skew_safe_join(snapshot.read("heads"), payloads, ["address"], "left")
        body = when(header_field("WARC-Type") == "revisit", b"").otherwise(
            col("payload")
        )
        return joined.select(
            "head", coalesce("payload", payload_error).alias("payload")
        ).withColumn("record", concat("head", body, lit(_RECORD_END.encode())))

    def pages(self) -> DataFrame:
        """Return each record with its page metadata and full payload, including for revisits."""
        return self.records().select(
            header_field(_PAGE_ID_FIELD).try_cast("bigint").alias("page_id"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Type").alias("record_type"),
            header_field(f"Refers-To-{_PAGE_ID_FIELD}")
            .try_cast("bigint")
            .alias("refers_to"),
            "payload",
            "record",
        )

    def export(self, folder: str, compression: str = "none") -> None:
        """Write the records to a new folder as standard WARC files, one per task."""
        unterminated = substring("record", 1, octet_length("record") - len(_RECORD_END))
        self.records().select(unterminated.cast("string")).write.text(
            folder, compression, _RECORD_END
        )

    def _append(self, heads: DataFrame, payloads: DataFrame) -> None:
        """Append headers and new payloads, deduplicating by content to detect hash collisions."""
        new_payloads = payloads.select(
            content_digest(col("payload")).alias("address"), "payload"
        )
        new_payloads = new_payloads.distinct()
        with self.store.commit() as commit:
            if commit.versions("payloads"):
                new_payloads = new_payloads.join(
                    commit.read("payloads").select("address"), "address", "anti"
                )
            stored = commit.append("payloads", new_payloads)
            if not stored.groupBy("address").count().filter(col("count") > 1).isEmpty():
                raise ReconciliationError(
                    "different payloads have the same SHA-256 digest"
                )
            commit.append("heads", heads)


def header_field(name: str) -> Column:
    """Extract a WARC header field from `head`, returning null if it is missing or empty."""
    warc_header = substring_index(col("head").cast("string"), _RECORD_END, 1)
    value = regexp_extract(warc_header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def base32(sha1_hex: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to Base32 in 40-bit chunks."""
    chunks = (
        conv(substring(sha1_hex, start, 10), 16, 32) for start in range(1, 41, 10)
    )
    digits = concat(*(lpad(chunk, 8, "0") for chunk in chunks))
    return translate(digits, _RADIX_32_DIGITS, _BASE32_ALPHABET)


def _with_first_capture(captures: DataFrame) -> DataFrame:
    sort_key = struct(
        col("page_id").isNull().alias("no_id"), "page_id", "url", "record_id"
    )
    first_captures = captures.groupBy("address").agg(F.min(sort_key).alias("first"))
    return skew_safe_join(captures, first_captures, ["address"])


def _build_record_head(captured_at: datetime, min_revisit_bytes: int) -> Column:
    payload_bytes = col("payload_bytes")
    first_capture = col("first")
    is_revisit = (first_capture["record_id"] != col("record_id")) & (
        payload_bytes >= min_revisit_bytes
    )
    warc_date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": payload_bytes,
        },
    )
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": warc_date,
            "WARC-Target-URI": _target_uri(col("url")),
            "WARC-Payload-Digest": concat(lit("sha1:"), base32(col("sha1"))),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, first_capture["record_id"]),
            "WARC-Refers-To-Target-URI": when(
                is_revisit, _target_uri(first_capture["url"])
            ),
            "WARC-Refers-To-Date": when(is_revisit, warc_date),
            _PAGE_ID_FIELD: col("page_id"),
            f"Refers-To-{_PAGE_ID_FIELD}": when(is_revisit, first_capture["page_id"]),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header)
            + when(is_revisit, 0).otherwise(payload_bytes),
        },
    )
    return concat(warc_header, http_header).cast("binary")


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws(_CRLF, lit(first_line), *lines), lit(_RECORD_END))


def _target_uri(url: Column) -> Column:
    """Build the target URI, percent-encoding whitespace to prevent header injection."""
    uri = coalesce(nullif(url, lit("")), lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri
