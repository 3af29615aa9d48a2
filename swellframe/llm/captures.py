"""Web captures: the request, response and metadata records of one fetch, as one nested row."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellframe.llm.tables import broadcast_if_small, salted_join, stored
from swellframe.llm.warc import hex_to_base32

_CAPTURE_TYPES = ("response", "revisit", "resource")
_COMPANION_TYPES = {"request": "requests", "metadata": "metadata"}
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join records into captures on their ``concurrent_to`` IDs, regardless of storage location.

    A capture is a response, revisit or resource record. A request or metadata record belongs to it
    if either references the other; metadata also belongs if linked to the capture's request. Links
    are resolved on IDs alone, so each payload is shuffled once. ``records`` must have the columns
    ``record_id``, ``record_type`` and ``concurrent_to``. All input columns are included in the
    nested records, so drop unneeded ones first.

    A request or metadata record with no matching capture, or with no ID, produces a row with a null
    ``response``. Request and metadata records are deduplicated, but duplicate captures produce
    duplicate rows. Other record types are filtered out.

    Returns:
        ``capture_id``, the ``response`` record, and sorted ``requests`` and ``metadata`` arrays.
    """
    df = records.select(
        records["record_id"].alias("id"),
        records["record_type"].alias("type"),
        F.struct("*").alias("record"),
    )
    df = stored(
        df.filter(F.col("type").isin(*_CAPTURE_TYPES, *_COMPANION_TYPES)), "records"
    )
    is_capture = F.col("type").isin(*_CAPTURE_TYPES)
    references = df.select("id", F.explode("record.concurrent_to").alias("other"))
    links = references.union(references.select("other", "id")).distinct()

    captures = df.filter(is_capture).select(F.col("id").alias("capture_id"), "record")
    direct_links = links.toDF("id", "capture_id").join(
        captures, "capture_id", "left_semi"
    )
    direct_links = stored(direct_links, "links")
    request_links = direct_links.join(
        df.filter(F.col("type") == "request"), "id", "left_semi"
    )
    indirect_links = (
        links.join(direct_links, "id", "left_anti")
        .join(request_links.toDF("other", "capture_id"), "other")
        .select("capture_id", "id")
    )
    capture_links = direct_links.unionByName(indirect_links).distinct()

    def collect_records(record_type: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(F.col("type") == record_type, F.col("record")))
        )

    companions = (
        df.filter(~is_capture)
        .join(capture_links, "id", "left")
        .groupBy(
            F.coalesce("capture_id", "id").alias("capture_id"),
            F.when(F.col("id").isNull(), F.col("record")).alias("nameless"),
        )
        .agg(
            *(
                collect_records(record_type).alias(name)
                for record_type, name in _COMPANION_TYPES.items()
            )
        )
    )
    return captures.join(companions, "capture_id", "full").select(
        "capture_id",
        F.col("record").alias("response"),
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in _COMPANION_TYPES.values()
        ),
    )


def build_page_records(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Build WARC records for each page: a request, a response and metadata with the page ID.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID stores the payload, and the others get a revisit record that references it.

    Null HTML becomes an empty payload, and HTML is never truncated. A null URL or ID is omitted
    from the records, and a null ID sorts below all others. Record IDs are derived from row values,
    so duplicate rows produce duplicate records. Other columns are ignored.
    """
    payload = F.coalesce(pages[html_col], F.lit("")).cast("binary")
    df = pages.select(
        pages[id_col].alias("id"), pages[url_col].alias("url"), payload.alias("payload")
    ).withColumn("sha1", F.sha1("payload"))
    df = df.withColumn("name", F.md5(F.to_json(F.struct("id", "url", "sha1"))))
    revisits = _find_revisits(df.filter(F.length("payload") >= min_revisit_bytes))
    df = df.join(broadcast_if_small(revisits, 500_000), "name", "left")

    is_revisit = F.col("original").isNotNull()
    capture_id = _record_id(F.col("name"), 0)
    url = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    host, target = (
        F.regexp_extract(url, r"^(?:\w+://)?([^/?#]*)/?([^#]*)", i) for i in (1, 2)
    )
    request = F.concat(F.lit("GET /"), target, F.lit(" HTTP/1.1\r\nHost: "), host)
    response = F.concat(
        F.lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        F.length("payload").cast("string"),
    )
    records = F.array(
        _record(
            record_type=F.lit("request"),
            record_id=_record_id(F.col("name"), 1),
            concurrent_to=F.array(capture_id),
            content_type=F.lit("application/http; msgtype=request"),
            http_head=request,
        ),
        _record(
            record_type=F.when(is_revisit, "revisit").otherwise("response"),
            record_id=capture_id,
            refers_to=_record_id(F.col("original"), 0),
            profile=F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
            payload_digest=F.concat(F.lit("sha1:"), hex_to_base32(F.col("sha1"))),
            content_type=F.lit("application/http; msgtype=response"),
            http_head=response,
            payload=F.when(~is_revisit, F.col("payload")),
        ),
        _record(
            record_type=F.lit("metadata"),
            record_id=_record_id(F.col("name"), 2),
            concurrent_to=F.array(capture_id),
            content_type=F.lit("application/warc-fields"),
            payload=F.concat(F.lit("page-id: "), "id", F.lit("\r\n")).cast("binary"),
        ),
    )
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    return df.select(
        url.alias("target_uri"), F.lit(date).alias("date"), F.inline(records)
    )


def build_page_inventory(records: DataFrame) -> DataFrame:
    """Summarize each page in a ``build_page_records`` archive, based on the stored payloads.

    Returns:
        One row per capture: ``page_id`` as a string, ``payload_bytes``, ``payload_digest``,
        ``record_type`` and ``refers_to``, the page that stores a revisit's payload. A revisit
        reports that payload's size and digest, or nulls if it is missing from the archive.
    """
    has_payload = F.col("record_type") == "response"
    metadata_fields = F.when(
        F.col("record_type") == "metadata", F.col("payload").cast("string")
    )
    record_stats = records.withColumn(
        "sha1", F.when(has_payload, F.sha1("payload"))
    ).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "sha1",
        F.when(has_payload, F.length("payload").cast("long")).alias("size"),
        F.nullif(
            F.regexp_extract(metadata_fields, "(?m)^page-id: (.*)$", 1), F.lit("")
        ).alias("page_id"),
    )
    captures = assemble_captures(record_stats).filter(F.col("response").isNotNull())
    page_id = F.array_max("metadata.page_id")
    pages = captures.select(
        F.col("response").withField("page_id", page_id).alias("page")
    )
    pages = stored(pages.select("page.*").drop("concurrent_to"), "captures")
    originals = pages.select(
        F.col("record_id").alias("refers_to"),
        F.struct("page_id", "sha1", "size").alias("original"),
    )
    revisits = pages.filter(F.col("refers_to").isNotNull())
    resolved_revisits = salted_join(
        revisits, originals.distinct(), "refers_to", "record_id", "left"
    )
    non_revisits = pages.filter(F.col("refers_to").isNull())
    return resolved_revisits.unionByName(non_revisits, allowMissingColumns=True).select(
        "page_id",
        F.coalesce("size", "original.size").alias("payload_bytes"),
        hex_to_base32(F.coalesce("sha1", "original.sha1")).alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Map the ``name`` of each page with a duplicate payload to the ``original`` that stores it."""
    # SHA-1 is vulnerable to collision attacks, so deduplicate on SHA-256.
    content_hash = F.unhex(F.sha2("payload", 256)).alias("content")
    pages = stored(pages.select("id", "name", content_hash), "payloads")
    originals = (
        pages.groupBy("content")
        .agg(
            F.max(F.struct("id", "name"))["name"].alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    duplicates = salted_join(pages, originals, "content", "name")
    revisits = duplicates.filter(F.col("name") != F.col("original")).select(
        "name", "original"
    )
    return stored(revisits.distinct(), "revisits")


def _record_id(page_hash: Column, record_index: int) -> Column:
    """Build a name-based UUID (version 8) for the page's record at ``record_index``."""
    uuid_template = f"<urn:uuid:$1-$2-8$3-{8 + record_index:x}$4-$5>"
    return F.regexp_replace(
        page_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", uuid_template
    )


def _record(**fields: Column) -> Column:
    names = (
        *("record_type", "record_id", "concurrent_to", "refers_to", "profile"),
        *("payload_digest", "content_type", "http_head", "payload"),
    )
    return F.struct(*(fields.get(name, F.lit(None)).alias(name) for name in names))
