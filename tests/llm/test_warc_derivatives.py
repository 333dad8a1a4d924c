"""Derived records parsed back by their own headers. The page is made up for this test."""

import gzip
import json
import time
import zlib
from html.parser import HTMLParser

import pytest

from skymart.llm.warc_derivatives import derivative_records, derive, digest, page_facts, page_text, plain_text

PAGE = """<html><head><title>A &amp; B</title><script>var x = "<p>no</p>";</script></head><body><!-- <a href="/no">no</a> -->
<p>One <b>bold</b> &lt;word&gt;<br>two</p><a class=x href='/next?a=1&amp;b=2'>next</a> 1 < 2 <a href="//[bad">bad</a></body>"""


def parse(record):
    head, rest = record.split(b"\r\n\r\n", 1)
    version, *lines = head.decode().split("\r\n")
    assert version == "WARC/1.1"
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields["Content-Length"])
    assert rest[size:] == b"\r\n\r\n"
    return fields, rest[:size]


def test_records_refer_to_their_response(spark):
    rows = [
        ("urn:uuid:1", "http://a.example/x/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK", bytearray(PAGE.encode()), 1),
        ("urn:uuid:2", None, None, None, None, 2),
        (None, "http://b.example/\r\nX: y", "d", "", bytearray(b"\xff plain"), 3),
    ]
    schema = "record_id string, target_uri string, warc_date string, http_headers string, payload binary, record int"
    responses = spark.createDataFrame(rows, schema)
    got = derivative_records(responses).collect()
    assert len(got) == 6 and len({r["record_id"] for r in got}) == 6
    for r in got:
        fields, block = parse(bytes(r["record"]))
        assert fields["WARC-Refers-To"] == f"<{r['refers_to']}>" and fields["WARC-Block-Digest"] == digest(block)
    first = {r["warc_type"]: parse(bytes(r["record"]))[1] for r in got if r["response_id"] == "urn:uuid:1"}
    assert first["conversion"].decode() == "A & B\nOne bold <word>\ntwo\nnext 1 < 2 bad"
    facts = json.loads(first["metadata"])
    assert facts["title"] == "A & B" and facts["http_headers"] == "HTTP/1.1 200 OK"
    assert facts["links"] == ["http://a.example/next?a=1&b=2", "//[bad"]
    assert facts["payload_digest"] == digest(PAGE.encode())
    assert derivative_records(responses.limit(0)).count() == 0


class Links(HTMLParser):
    """The links that the standard parser finds."""

    def __init__(self, page):
        super().__init__()
        self.found = []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        if tag == "a" and (link := dict(attrs).get("href")):
            self.found.append(link)


def test_links_match_the_standard_parser():
    page = """<a href="1">x</a><A class='c' HREF = '2>3' id=x>y</a><abbr href=no>z</abbr><a name=q><a\nhref=4>w</a>
    <a href="5&amp;6"title="t">v</a><p href="no">u</p><a title="a" href='7'/>"""
    assert page_facts(page, "")["links"] == Links(page).found == ["1", "2>3", "4", "5&6", "7"]


@pytest.mark.parametrize("part", ["<a ", "<a href='", "<title>", "</title ", "<p ", "<!-- ", "<script>", "<a href=", "<a x>", "<meta "])
def test_long_broken_pages_take_one_pass(part):
    page = part * (4_000_000 // len(part))
    start = time.monotonic()
    for text in (page, page + ">"):
        page_facts(text, ""), plain_text(text), page_text(text.encode(), "")
    assert time.monotonic() - start < 20


def test_charset_and_compression_of_the_headers():
    text = "<p>Привет</p>"
    bare = zlib.compressobj(wbits=-15)
    for payload, headers in [
        (text.encode("cp1251"), "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=windows-1251"),
        (gzip.compress(text.encode("koi8-r")), "content-encoding: gzip\r\ncontent-type: text/html;charset='koi8-r'\r\n"),
        (zlib.compress(text.encode()), "Content-Encoding: deflate"),
        (bare.compress(text.encode()) + bare.flush(), "Content-Encoding: deflate"),
        (text.encode(), "Content-Encoding: gzip\r\nContent-Type: text/html; charset=nonsense"),
    ]:
        assert page_text(payload, headers) == text
    assert page_text(b'<meta charset="cp1251">' + text.encode("cp1251"), "").endswith(text)
    assert page_text(b"\x1f\x8b broken", "Content-Encoding: gzip") == "\x1f\ufffd broken"


def test_digests_of_the_source_are_passed_on():
    response = dict(record_id="urn:uuid:1", target_uri=None, warc_date=None, http_headers=None, payload=b"x")
    records = derive(response | {"payload_digest": "sha1:P", "block_digest": "sha1:B"})
    assert [r[6] for r in records] == ["sha1:P"] * 2
    facts = json.loads(parse(records[0][7])[1])
    assert (facts["payload_digest"], facts["block_digest"]) == ("sha1:P", "sha1:B")
