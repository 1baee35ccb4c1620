"""Block lists against a plain replay; WARC files read back record by record."""

import glob
import gzip
import os
import time
from datetime import datetime

from tifo.llm.url_filters import judged_captures
from tifo.llm.warc import derived_records, digest, metadata_block, plain_text, write_records


def test_lists_hold_at_fetch_time(spark):
    day = lambda n: datetime(2024, 1, n)
    entries = [("Spam.example", "spam", "add", day(3)), ("spam.example", "spam", "add", day(4)), ("spam.example", "spam", "remove", day(6)),
               ("spam.example", "spam", "add", day(9)), ("ok.example/bad", "adult", "add", day(1)), ("x.example", "spam", "add", None),
               (None, "spam", "add", day(1)), ("ok.example", None, "gone", day(1))]
    asked = [("http://a.b.spam.example/x", 2, False), ("https://SPAM.example:80?q", 3, True), ("http://u:p@spam.example", 5, True),
             ("//spam.example/", 6, False), ("http://spam.example", 9, True), ("http://notspam.example", 9, False),
             ("http://www.ok.example/bad/1", 2, True), ("http://ok.example/good", 2, False), ("http://x.example", 9, False),
             ("no url", 9, False), (None, 9, False), ("http://spam.example", None, False)]
    rows = [(n, url, d and day(d), "x") for n, (url, d, _) in enumerate(asked)]
    rows += rows[:2]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, pattern string")
    listed = spark.createDataFrame(entries, "pattern string, category string, action string, listed_at timestamp")
    found = {r["page_id"]: r["blocked"] for r in judged_captures(captures, listed).collect()}
    assert found == {n: blocked for n, (_, _, blocked) in enumerate(asked)}
    assert not any(r["blocked"] for r in judged_captures(captures, listed.limit(0)).collect())


def test_broken_pages_take_time_by_their_length():
    started = time.process_time()
    for piece in ("<!--", "<script>", "<title>", "<title ", "<a ", "<a href='", "<p ", "<", "<!--<head>", "</script "):  # made-up broken pages
        page = piece * (1_000_000 // len(piece))
        plain_text(page), metadata_block("", page)
    assert time.process_time() - started < 20
    assert plain_text("<p>a<!-- open <b>c</b><script>x</script>d<i") == "ac d<i"
    assert plain_text(f"&#{'1' * 5000}; &#65;") == "\ufffd A"
    assert metadata_block("", "<title>x<a name=y><a href=''><a\nhref=z") == "outlink: \r\noutlink: z\r\n"


def test_warc_round_trip(spark, scratch):
    page = ("<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- no --><p>One <b>t</b>wo &lt;3<br>é"
            "<script>var a='</p>';</script><a href='/x?a=1&amp;b'>go</a></body></html>")
    rows = [("<r1>", "http://e.example/é", datetime(2024, 1, 2, 3, 4, 5), "HTTP/1.1 200 OK\r\nServer: s", page, None, 1),
            ("<r2>", None, None, None, None, "sha1:GIVEN", 2), ("<r3>", "http://e.example", None, "", "", None, 3)]
    df = spark.createDataFrame(rows, "record_id string, target_uri string, fetched_at timestamp, http_headers string, payload string, payload_digest string, kind long")
    records = derived_records(df)
    found = {(r["refers_to"], r["kind"]): r for r in records.collect()}
    assert found["<r1>", "conversion"]["block"] == "One two <3\né go"
    assert found["<r1>", "metadata"]["block"] == ("source-status: HTTP/1.1 200 OK\r\nsource-header: Server: s\r\ntitle: A & B\r\noutlink: /x?a=1&b\r\n")
    assert found["<r1>", "conversion"]["source_digest"] == digest(page) and found["<r2>", "metadata"]["source_digest"] == "sha1:GIVEN"
    assert derived_records(df.limit(0)).count() == 0

    write_records(records, os.path.join(scratch, "warc"))
    seen = {}
    for name in glob.glob(os.path.join(scratch, "warc", "*.gz")):
        data = gzip.open(name).read()
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
            size = int(fields["Content-Length"])
            assert fields["WARC-Block-Digest"] == digest(rest[:size]) and rest[size:size + 4] == b"\r\n\r\n"
            seen[fields["WARC-Refers-To"], fields["WARC-Type"]] = rest[:size].decode()
            data = rest[size + 4:]
    assert seen == {key: r["block"] for key, r in found.items()}
