"""Content-addressed web archive: every payload stored once, every record rebuilt by a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.llm.stages import read_table, written

CRLF = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Digits that ``conv`` uses for base 32, in the order of BASE32.
CONV32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def base32_sha1(payload: Column) -> Column:
    """Bare upper-case base-32 SHA-1 of a binary column (five hex digits make four letters)."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), CONV32, BASE32)


def _line(name: str, value: Column) -> Column:
    """One header line; a null value leaves the line out."""
    return F.coalesce(F.concat(F.lit(name + ": "), value, F.lit(CRLF)), F.lit(""))


def _urn(record: Column) -> Column:
    h = F.md5(record)
    cut = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cut), F.lit(">"))


def record_headers(pages: DataFrame, captured_at: str) -> DataFrame:
    """One exact WARC/1.1 header block per row of ``pages``.

    Of rows with equal payloads one with the largest ``page_id`` is the response;
    the others are revisits that name it.  Every row has its own record id, also
    when it repeats a page id or has none.  A null html is an empty payload, a null url leaves its header
    line out, and line breaks in a url are percent-encoded.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = written(pages.select(
        F.monotonically_increasing_id().alias("row"), "page_id", "url", F.octet_length(body).cast("long").alias("payload_bytes"),
        F.sha2(body, 256).alias("content_key"), base32_sha1(body).alias("digest")), "page-digests")
    owner = digests.groupBy("content_key").agg(F.max(F.struct("page_id", "row")).alias("owner"))
    shared = digests.join(owner, "content_key")
    revisit = F.col("row") != F.col("owner.row")
    record = lambda page_id, row: _urn(F.concat_ws(
        " ", F.lit(captured_at), "content_key", F.coalesce(F.col(page_id).cast("string"), F.lit("-")), F.col(row).cast("string")))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat(
        F.lit("WARC/1.1" + CRLF),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", record("page_id", "row")),
        _line("WARC-Date", F.lit(captured_at)),
        _line("WARC-Target-URI", url),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _line("WARC-Refers-To", F.when(revisit, record("owner.page_id", "owner.row"))),
        _line("WARC-Profile", F.when(revisit, F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _line("Content-Type", F.when(~revisit, F.lit("text/html; charset=utf-8"))),
        _line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")).cast("string")))
    return shared.select("page_id", "content_key", F.when(revisit, F.col("owner.page_id")).alias("refers_to"),
                         header.alias("header"))


def write_archive(pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z") -> tuple[DataFrame, DataFrame]:
    """Store the pages and return the two stored tables ``(headers, payloads)``.

    ``headers`` has one row per page, ``payloads`` one per distinct payload with
    its SHA-256 as the address.  Each task passes on one copy of a payload, so one
    that a third of all pages share is moved once a task and written once.
    """
    headers = written(record_headers(pages, captured_at), "record-headers")
    payloads = pages.select(F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")) \
        .select(F.sha2("payload", 256).alias("content_key"), "payload").dropDuplicates(["content_key"])
    return headers, written(payloads, "payloads")


def read_archive(headers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Rebuild every original record: its header block and its full payload.

    A payload is measured and its address checked once, where it is stored; a
    payload that doesn't match its address stops the job.
    """
    intact = F.sha2("payload", 256) == F.col("content_key")
    checked = payloads.select("content_key", F.when(intact, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "content_key")).cast("binary")).alias("payload"))
    return headers.join(checked, "content_key")


def warc_text(records: DataFrame) -> DataFrame:
    """Records as WARC text, one per row; write it with ``lineSep`` set to two CRLFs.

    Responses carry their payload and revisits carry none, so the files follow
    the format and hold every payload once.
    """
    response = F.col("header").contains(CRLF + "WARC-Type: response" + CRLF)
    body = F.when(response, F.decode("payload", "UTF-8")).otherwise("")
    return records.select(F.concat("header", F.lit(CRLF), body).alias("value"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back and list what each record holds.

    Type and digest come from the stored header; the size is that of the payload
    read back.
    """
    headers, payloads = write_archive(read_table(spark, folder, "pages"))
    records = read_archive(headers, payloads)
    return records.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.regexp_extract("header", "WARC-Payload-Digest: sha1:([A-Z2-7]{32})", 1).alias("payload_digest"),
        F.regexp_extract("header", "WARC-Type: ([a-z]+)", 1).alias("record_type"), "refers_to")
