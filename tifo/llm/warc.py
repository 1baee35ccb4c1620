"""Derivative records of web captures: metadata and plain text, as WARC records.

Each response gives a metadata record (status, headers, title, links) and a
conversion record with the page's text. Both name the response they refer to,
keep its address and date, and carry its digest next to their own.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tifo.llm.tables import with_package

UNSEEN = re.compile(r"<!--|<(script|style|noscript|template|head)\b", re.I)
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|blockquote|pre|hr)\b[^>]*>", re.I)
TAG = re.compile(r"<[/!?A-Za-z][^>]*>")
TITLE, TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile("</title", re.I)
#: An anchor up to its address or, without one, to the end of its tag.
LINK = re.compile(r"""<a\b[^>]*?(?:\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))|>)""", re.I)
#: Python refuses to read whole numbers of more than 4,300 digits.
ENDLESS_CODE = re.compile("&#[0-9]{4000,};?")
KINDS = ("metadata", "conversion")


def digest(data: str | bytes) -> str:
    data = data.encode() if isinstance(data, str) else data
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def unescaped(text: str) -> str:
    return html.unescape(ENDLESS_CODE.sub("\ufffd", text))


def without_unseen(page: str) -> str:
    """The page with a space for every comment, script and other element that is not shown.

    One that is never closed stays. The end of each kind is not searched for
    again once it is missing, so the time follows the length of the page.
    """
    kept, done, at, endless = [], 0, 0, set()
    while start := UNSEEN.search(page, at):
        kind, at = (start[1] or "").lower(), start.end()
        if kind not in endless:
            end = re.compile(rf"</{kind}\s*>" if kind else "-->", re.I).search(page, at)
            if end:
                kept += [page[done:start.start()], " "]
                done = at = end.end()
            else:
                endless.add(kind)
    return "".join(kept) + page[done:]


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one block element a line."""
    text = without_unseen(page)
    tags = text.rfind(">") + 1  # a tag opened after the last ">" has no end
    text = unescaped(TAG.sub("", BREAK.sub("\n", text[:tags])) + text[tags:])
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def page_title(page: str) -> str | None:
    start = TITLE.search(page, 0, page.rfind(">") + 1)
    end = start and TITLE_END.search(page, start.end())
    return " ".join(unescaped(page[start.end():end.start()]).split()) if end else None


def metadata_block(status: str, page: str) -> str:
    """Fields of the metadata record: source status and headers, title and links."""
    lines = [x.strip() for x in re.split(r"\r?\n", status) if x.strip()]
    fields = [f"source-status: {lines[0]}"] if lines else []
    fields += [f"source-header: {x}" for x in lines[1:]]
    title = page_title(page)
    if title is not None:
        fields.append(f"title: {title}")
    fields += ["outlink: " + "".join(unescaped(m[m.lastindex]).split()) for m in LINK.finditer(page + ">") if m.lastindex]
    return "".join(f"{x}\r\n" for x in fields)


def derive(record: dict) -> list[dict]:
    """The two derived records of a response."""
    page, source = record["payload"] or "", record["record_id"]
    blocks = (("application/warc-fields", metadata_block(record["http_headers"] or "", page)), ("text/plain", plain_text(page)))
    payload_digest = record["payload_digest"] or digest(page)
    found = []
    for kind, (content_type, block) in zip(KINDS, blocks):
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {record['target_uri']} {record['fetched_at']} {kind}')}>"
        found.append({"kind": kind, "derived_id": name, "content_type": content_type, "block": block, "block_digest": digest(block),
                      "source_digest": payload_digest, "content_length": len(block.encode())})
    return found


def derived_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion record of every response, two rows each.

    ``responses`` needs record_id, target_uri, fetched_at (timestamp),
    http_headers (status line and headers), payload (the page) and
    payload_digest (null: computed); other columns are ignored. Null headers or
    payload are empty and give an empty block. Equal rows give equal records.
    Returns kind, record_id, refers_to, target_uri, fetched_at, content_type,
    content_length, block_digest, source_digest and block.
    """
    @F.arrow_udf("array<struct<kind: string, derived_id: string, content_type: string, block: string, block_digest: string, "
                 "source_digest: string, content_length: bigint>>")
    def derived(rows: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([(n, pa.string()) for n in ("kind", "derived_id", "content_type", "block", "block_digest", "source_digest")]
                                  + [("content_length", pa.int64())]))
        return pa.array([derive(r.as_py()) for r in rows], kind)

    needed = F.struct("record_id", "target_uri", F.col("fetched_at").cast("string").alias("fetched_at"), "http_headers",
                      "payload", "payload_digest")
    return (with_package(responses).select("record_id", "target_uri", "fetched_at", F.explode(derived(needed)).alias("d"))
            .select("d.kind", F.col("d.derived_id").alias("record_id"), F.col("record_id").alias("refers_to"), "target_uri", "fetched_at",
                    "d.content_type", "d.content_length", "d.block_digest", "d.source_digest", "d.block"))


def write_records(records: DataFrame, folder: str) -> None:
    """Write derived records as gzipped WARC files into ``folder``, which must not exist yet."""
    def header(name, value):
        return F.when(value.isNull(), "").otherwise(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")))

    date = F.date_format(F.to_utc_timestamp("fetched_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = F.concat(F.lit("WARC/1.1\r\n"), header("WARC-Type", F.col("kind")), header("WARC-Record-ID", F.col("record_id")),
                    header("WARC-Refers-To", F.col("refers_to")), header("WARC-Target-URI", F.col("target_uri")), header("WARC-Date", date),
                    header("WARC-Block-Digest", F.col("block_digest")), header("WARC-Source-Payload-Digest", F.col("source_digest")),
                    header("Content-Type", F.col("content_type")), header("Content-Length", F.col("content_length")))
    (records.select(F.concat(head, F.lit("\r\n"), "block").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))
