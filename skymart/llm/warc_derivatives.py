"""Metadata and plain-text records derived from the responses of a web crawl, in WARC 1.1 form.

Each response gives two records that point back to it: a `metadata` record with its HTTP headers, title
and links as JSON, and a `conversion` record with the page's text. Record ids are derived from the
response's id, so a repeated run writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|title|body)\b[^>]*>", re.I)
TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
TITLE, TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile(r"</title\s*>", re.I)
ANCHOR, HREF = re.compile(r"<a\b", re.I), re.compile(r"\bhref\s*=\s*", re.I)
LINK = re.compile(r""""([^"]*)"|'([^']*)'|([^\s>"']+)""")

CHARSET = re.compile(r"""^content-type:[^\n]*?charset\s*=\s*["']?([\w.:-]+)""", re.I | re.M)
PAGE_CHARSET = re.compile(rb"""<meta\b[^<>]{0,200}?charset\s*=\s*["']?([\w.:-]+)""", re.I)
CODING = re.compile(r"^content-encoding:[ \t]*([^\r\n]*)", re.I | re.M)

#: Bytes of a page in which its own charset must be declared.
DECLARATION = 1024

#: Bytes that a compressed payload may unpack to; beyond that it is not a page but an attack, and is left packed.
MOST_UNPACKED = 256 * 1024 * 1024

RECORD = (
    "response_id string, warc_type string, record_id string, refers_to string, target_uri string, "
    "block_digest string, payload_digest string, record binary"
)


def unpacked(payload: bytes, http_headers: str) -> bytes:
    """The payload without the compression that its headers name; as it is where that is unknown or broken."""
    for coding in reversed(" ".join(CODING.findall(http_headers)).lower().replace(",", " ").split()):
        if coding in ("gzip", "x-gzip", "deflate"):
            for bits in (47, -15):  # with a gzip or zlib header, or bare
                try:
                    stream = zlib.decompressobj(bits)
                    plain = stream.decompress(payload, MOST_UNPACKED)
                except zlib.error:
                    continue
                payload = payload if stream.unconsumed_tail else plain
                break
        elif coding != "identity":
            return payload
    return payload


def page_text(payload: bytes, http_headers: str) -> str:
    """The page as text, by the charset of its headers, else by its own declaration, else as UTF-8."""
    content = unpacked(payload, http_headers)
    named = CHARSET.search(http_headers)
    declared = PAGE_CHARSET.search(content[:DECLARATION])
    charset = named[1] if named else declared[1].decode("ascii", "replace") if declared else "utf-8"
    try:
        return content.decode(charset, "replace")
    except (LookupError, UnicodeError):  # no such charset, or not one of text
        return content.decode("utf-8", "replace")


def _tags_to(mark: str, pattern: re.Pattern, text: str) -> str:
    """`text` with `mark` for each tag. Nothing after the last `>` can be one, so no search runs to the end in vain."""
    end = text.rfind(">") + 1
    return pattern.sub(mark, text[:end]) + text[end:]


def plain_text(page: str) -> str:
    """The page's visible text, one line per block, without empty lines."""
    text = html.unescape(_tags_to("", TAG, _tags_to("\n", BREAK, HIDDEN.sub(" ", page))))
    return "\n".join(line for line in (" ".join(part.split()) for part in text.split("\n")) if line)


def page_title(page: str) -> str | None:
    page = page[: page.rfind(">") + 1]
    begin = TITLE.search(page)
    end = TITLE_END.search(page, begin.end()) if begin else None
    return " ".join(html.unescape(_tags_to("", TAG, page[begin.end() : end.start()])).split()) if end else None


def page_links(page: str) -> Iterator[str]:
    """The `href` of each link, in one pass: the search goes on after the link or tag that it has just read."""
    found = ANCHOR.search(page)
    while found and (end := page.find(">", found.end())) >= 0:
        name = HREF.search(page, found.end(), end)
        value = LINK.match(page, name.end()) if name else None
        if value:
            yield html.unescape(next(x for x in value.groups() if x is not None))
            end = max(end, value.end())
        found = ANCHOR.search(page, end)


def page_facts(page: str, target_uri: str) -> dict:
    """Title and absolute links of a page, in order."""
    links = []
    for link in page_links(HIDDEN.sub(" ", page)):
        try:
            links.append(urljoin(target_uri, link))
        except ValueError:  # not a URL that can be joined; it is kept as written
            links.append(link)
    return {"title": page_title(page), "links": links}


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record(kind: str, content_type: str, response: dict, block: bytes, payload_digest: str) -> tuple:
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{response['record_id']}#{kind}").urn
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{name}>",
        "WARC-Refers-To": f"<{response['record_id']}>",
        "WARC-Target-URI": response["target_uri"],
        "WARC-Date": response["warc_date"],
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": len(block),
    }
    # A line break inside a value would start a new header field.
    lines = [f"{key}: {' '.join(str(value).split())}" for key, value in fields.items() if value is not None]
    record = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    return (
        response["record_id"], kind, name, response["record_id"], response["target_uri"],
        fields["WARC-Block-Digest"], payload_digest, record,
    )


def derive(response: dict) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    payload = response["payload"] or b""
    page = page_text(payload, response["http_headers"] or "")
    payload_digest = response["payload_digest"] or digest(payload)
    facts = {
        "http_headers": response["http_headers"],
        "payload_digest": payload_digest,
        **({"block_digest": response["block_digest"]} if response["block_digest"] else {}),
        **page_facts(page, response["target_uri"] or ""),
    }
    return [
        _record("metadata", "application/json", response, json.dumps(facts, ensure_ascii=False).encode(), payload_digest),
        _record("conversion", "text/plain; charset=utf-8", response, plain_text(page).encode(), payload_digest),
    ]


def derivative_records(responses: DataFrame) -> DataFrame:
    """Two rows per row of `responses`, with the whole record in `record`.

    `responses` has `record_id` (a URN), `target_uri`, `warc_date`, `http_headers` (text) and `payload`
    (binary, as sent), and may have the response's own `payload_digest` and `block_digest`, which are passed on; a missing
    payload digest is computed. Other columns are not read. Compression and charset are those of the HTTP headers. A null payload counts as empty, other nulls leave out their field, and a
    null id is an error of the crawl that gives records referring to `None`. Repeated responses give
    repeated records, and an empty table gives an empty result.
    """
    rows = responses.select(
        F.coalesce(F.col("record_id"), F.lit("None")).alias("record_id"),
        "target_uri", F.col("warc_date").cast("string").alias("warc_date"), "http_headers", "payload",
        *[(F.col(c) if c in responses.columns else F.lit(None)).cast("string").alias(c) for c in ("payload_digest", "block_digest")],
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                made = [record for row in batch.slice(at, 500).to_pylist() for record in derive(row)]
                columns = [pa.array(c, pa.string()) for c in [*zip(*made)][:-1]]
                records = pa.array([r[-1] for r in made], pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, records], names=[x.split()[0] for x in RECORD.split(", ")])

    return rows.mapInArrow(run, RECORD)
