"""Archive web pages as WARC records with payload deduplication, and list the pages in those archives."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    desc,
    first,
    floor,
    format_string,
    greatest,
    inline,
    isnull,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    min_by,
    regexp_replace,
    replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    translate,
    unhex,
    when,
)

from quotemill.llm.frames import (
    let,
    partition_count,
    checkpoint_to_scratch,
    text_bytes,
    sum_column,
)
from quotemill.llm.warc import CHUNK_BYTES, write_archives

_PAGE_ID = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 128 << 20,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one record for each (page_id, url, html) row, and return (archive, records) for each archive.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest page_id (nulls last)
    becomes a response record, and the rest, including duplicate rows, become revisit records that refer to it. A null
    html becomes an empty payload and a null url becomes `about:blank`. Other columns are ignored. Each archive holds
    up to roughly `archive_bytes` of payload. Payloads are shuffled once, by page, so a common one does not cause skew.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages.select(
        col("page_id").cast("long"),
        _target_uri("url").alias("url"),
        text_bytes("html").alias("payload"),
    )
    rows = rows.withColumn("content", unhex(sha2("payload", 256)))
    rows = rows.withColumn("page", md5(to_json(struct("page_id", "url", "content"))))
    index = checkpoint_to_scratch(
        rows.select("page", "page_id", "content", length("payload").alias("size"))
    )

    eligible = index.filter(col("size") >= min_revisit_bytes)
    original_key = min_by("page", struct(isnull("page_id"), "page_id", "page")).alias(
        "original"
    )
    originals = checkpoint_to_scratch(
        eligible.groupBy("content")
        .agg(original_key, count("*").alias("pages"))
        .filter("pages > 1")
    )
    page_to_original = (
        eligible.join(originals, "content").select("page", "original").distinct()
    )

    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    num_archives = max(
        parallelism, partition_count(sum_column(index, col("size")), archive_bytes)
    )
    # Union in each page's original as a separate row that sorts first. A join could be replanned and shuffle twice.
    partitioned = (
        rows.drop("content")
        .unionByName(page_to_original, allowMissingColumns=True)
        .repartition(num_archives, "page")
    )
    running_window = (
        Window.partitionBy("page")
        .orderBy(desc("original"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    dedup_columns = {
        "original": first("original").over(running_window),
        "copy": count("url").over(running_window),
    }
    records = partitioned.withColumns(dedup_columns).filter(col("url").isNotNull())
    return write_archives(_build_chunk_table(records, date, chunk_bytes), path)


def list_pages(chunks: DataFrame) -> DataFrame:
    """List responses and revisits as page_id, payload_bytes, payload_digest, record_type, refers_to, url, is_intact.

    Size and digest are computed on read. A revisit takes them from the response it refers to, and they are null if
    that response is missing from `chunks`. `is_intact` is true if the digest matches the one in the record's header.
    """
    fields = col("fields")
    records = chunks.filter(
        col("is_last") & fields["WARC-Type"].isin("response", "revisit")
    ).select(
        fields[_PAGE_ID].try_cast("long").alias("page_id"),
        fields["WARC-Type"].alias("record_type"),
        fields["WARC-Target-URI"].alias("url"),
        fields["WARC-Payload-Digest"].alias("declared"),
        coalesce(fields["WARC-Refers-To"], "record_id").alias("holder"),
        "bytes_so_far",
        "digest_so_far",
    )
    records = checkpoint_to_scratch(records)
    payloads = records.filter("record_type = 'response'").selectExpr(
        "holder",
        "page_id AS response_id",
        "bytes_so_far AS payload_bytes",
        "digest_so_far AS payload_digest",
    )
    return records.join(payloads, "holder", "left").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', response_id, NULL) AS refers_to",
        "url",
        "coalesce(declared = 'sha1:' || payload_digest, false) AS is_intact",
    )


def _build_chunk_table(records: DataFrame, date: str, chunk_bytes: int) -> DataFrame:
    is_revisit = col("original").isNotNull() & (
        (col("original") != col("page")) | (col("copy") > 1)
    )
    record_id = _record_id(col("page"), col("copy"))
    http_head = format_string(_HTTP_HEAD, length("payload")).cast("binary")
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id,
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), let(sha1("payload"), _base32)),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original"), lit(1))),
        _PAGE_ID: col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (length(http_head) + length(stored_payload)).cast("string"),
    }

    def split_into_chunks(payload: Column) -> Column:
        last_chunk_no = floor(greatest(length(payload) - 1, lit(0)) / chunk_bytes).cast(
            "int"
        )
        return transform(
            sequence(lit(0), last_chunk_no),
            lambda chunk_no: struct(
                chunk_no.alias("chunk_no"),
                (chunk_no == last_chunk_no).alias("is_last"),
                substring(payload, chunk_no * chunk_bytes + 1, chunk_bytes).alias(
                    "data"
                ),
            ),
        )

    warc_records = records.select(
        record_id.alias("record_id"),
        map_from_arrays(lit(list(fields)), array(*fields.values())).alias("fields"),
        http_head.alias("http_head"),
        stored_payload.alias("stored"),
    )
    return warc_records.select(
        "record_id",
        "fields",
        "http_head",
        inline(let(col("stored"), split_into_chunks)),
    )


def _target_uri(url_column: str) -> Column:
    """Percent-encode spaces, tabs and line breaks in the URL. A null URL becomes `about:blank`."""
    uri = coalesce(url_column, lit("about:blank"))
    for char in " \t\r\n":
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    return uri


def _record_id(page_key: Column, occurrence: Column) -> Column:
    """Build a name-based UUID, so that task retries write the same ids and a revisit can reference its response."""
    digest = md5(concat_ws("/", page_key, occurrence))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1_hex: Column) -> Column:
    groups = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
