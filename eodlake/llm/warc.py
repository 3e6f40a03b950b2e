"""Derived WARC records: linked metadata and plain text for archived responses.

Every ``response`` record yields a ``metadata`` record (a JSON description with
title and links) and a ``conversion`` record (the page's visible text). Both name
the response in WARC-Refers-To and keep its address, date, headers and digests.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIDDEN = {"script", "style", "noscript", "template"}
_BREAKS = {"p", "div", "br", "li", "tr", "table", "ul", "ol", "section", "article", "header", "footer", "nav", "h1", "h2", "h3", "h4", "h5", "h6", "title", "pre", "blockquote"}


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.title: list[str] = []
        self.links: list[str] = []
        self.hidden = self.pre = 0
        self.in_title = False

    def parse_marked_section(self, i, report=1):
        """Takes ``<![...]>`` as a comment up to the next ``>``, as browsers do."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in _HIDDEN
        self.pre += tag == "pre"
        self.in_title = tag == "title" or self.in_title
        if tag in _BREAKS:
            self.parts.append("\n")
        if tag == "a":
            self.links += [v for k, v in attrs if k == "href" and v]

    def handle_endtag(self, tag):
        if tag in _HIDDEN and self.hidden:
            self.hidden -= 1
        if tag == "pre" and self.pre:
            self.pre -= 1
        if tag == "title":
            self.in_title = False
        if tag in _BREAKS:
            self.parts.append("\n")

    def handle_data(self, data):
        if self.in_title:
            self.title.append(data)
        elif not self.hidden:
            self.parts.append(data if self.pre else re.sub(r"\s+", " ", data))  # lines end at tags, but in <pre> as written


def _joined_chunks(body: bytes) -> bytes:
    """The data of a chunked body, as far as it arrived; a body without chunks stays as it is."""
    out, at = [], 0
    while size := re.compile(rb"[ \t]*([0-9A-Fa-f]{1,15})[^\r\n]*\r?\n").match(body, at):
        n = int(size[1], 16)
        out.append(body[size.end() : size.end() + n])
        at = size.end() + n
        at += 2 if body[at : at + 2] == b"\r\n" else body[at : at + 1] == b"\n"
        if not n:
            break
    return b"".join(out) if out else body


def _unpacked(body: bytes, encoding: str) -> bytes:
    """A compressed body's content, as far as it can be read; one that isn't compressed at all stays as it is."""
    if encoding in ("gzip", "x-gzip") and body[:2] != b"\x1f\x8b":
        return body
    if encoding in ("gzip", "x-gzip", "deflate"):
        for window in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):  # with a gzip or zlib header, or none
            unpack, out = zlib.decompressobj(window), []
            try:
                for i in range(0, len(body), 65536):
                    out.append(unpack.decompress(body[i : i + 65536]))
            except zlib.error:  # broken from here on
                pass
            if any(out):
                return b"".join(out)
        return b""
    return body if encoding in ("", "identity") else b""


def decoded_body(body: bytes, headers: dict[str, str]) -> bytes:
    """The body without its transfer and content encodings.

    Chunked, gzip and deflate bodies are decoded as far as they are intact; an
    encoding that is not known leaves an empty body.
    """
    for name in ("transfer-encoding", "content-encoding"):
        for encoding in reversed([x.strip().lower() for x in headers.get(name, "").split(",")]):
            body = _joined_chunks(body) if encoding == "chunked" else _unpacked(body, encoding)
    return body


def read_response(block: bytes) -> dict:
    """Status line, headers, title, links and visible text of an HTTP response."""
    head, _, body = bytes(block or b"").partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines) if k.strip()}
    body = decoded_body(body, headers)
    charset = re.search(r"charset=\"?([\w.:-]+)", headers.get("content-type", ""), re.I)
    try:
        source = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # a charset that does not exist
        source = body.decode("utf-8", "replace")
    page = _Page()
    if re.match(r"text/html|application/xhtml|$", headers.get("content-type", ""), re.I):
        page.feed(source)
        page.close()
    else:
        page.parts = [source] if headers["content-type"].lower().startswith("text/") else []
    text = "\n".join(x for x in (re.sub(r"\s+", " ", line).strip() for line in "".join(page.parts).split("\n")) if x)
    return {"status": status, "http_headers": headers, "title": " ".join("".join(page.title).split()), "links": page.links, "text": text}


def _read(block: Column) -> Column:
    @F.pandas_udf("status string, http_headers map<string,string>, title string, links array<string>, text string")
    def read(blocks: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in blocks:
            yield pd.DataFrame([read_response(b) for b in batch], columns=["status", "http_headers", "title", "links", "text"])

    return read(block)


def _record_id(source: Column, kind: str) -> Column:
    """A UUID that follows from the source record, so that a rerun gives the same record."""
    h = F.sha2(F.concat_ws("\n", F.lit(kind), source), 256)
    return F.concat(F.lit("<urn:uuid:"), F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-8"), F.substring(h, 14, 3),
                    F.lit("-8"), F.substring(h, 18, 3), F.lit("-"), F.substring(h, 21, 12), F.lit(">"))


def derive(responses: DataFrame) -> DataFrame:
    """One metadata and one conversion record for every response record.

    ``responses`` has ``headers`` (the WARC header fields by name) and ``block``
    (the HTTP response as bytes). Returns ``record_id``, ``warc_type``, ``refers_to``,
    ``headers`` (those of the new record) and ``content``. Rows whose headers are
    NULL or lack WARC-Record-ID cannot be referred to: ``refers_to`` is NULL and the id follows
    from the block alone. A NULL block counts as an empty response with empty
    text; repeated rows give repeated records.
    """
    h = F.coalesce(F.col("headers"), F.create_map().cast("map<string,string>"))
    rows = responses.select(h.alias("h"), F.coalesce("block", F.lit(b"")).alias("block"))
    source = F.col("h")["WARC-Record-ID"]
    rows = rows.select("h", source.alias("refers_to"), F.coalesce(source, F.sha2("block", 256)).alias("seed"), _read(F.col("block")).alias("page"))
    about = F.to_json(F.struct(
        F.col("page.status").alias("status"), F.col("page.http_headers").alias("http_headers"), F.col("page.title").alias("title"),
        F.col("page.links").alias("links"), F.col("h").alias("source_headers")))
    kinds = F.array(
        F.struct(F.lit("metadata").alias("warc_type"), F.lit("application/json").alias("content_type"), _record_id(F.col("seed"), "metadata").alias("record_id"), about.alias("content")),
        F.struct(F.lit("conversion").alias("warc_type"), F.lit("text/plain; charset=utf-8").alias("content_type"), _record_id(F.col("seed"), "conversion").alias("record_id"), F.col("page.text").alias("content")))
    rows = rows.select("h", "refers_to", F.inline(kinds))
    fields = [
        ("WARC-Type", F.col("warc_type")), ("WARC-Record-ID", F.col("record_id")), ("WARC-Refers-To", F.col("refers_to")),
        ("WARC-Target-URI", F.col("h")["WARC-Target-URI"]), ("WARC-Date", F.col("h")["WARC-Date"]),
        ("WARC-Refers-To-Payload-Digest", F.col("h")["WARC-Payload-Digest"]),
        ("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2("content", 256))),
        ("Content-Type", F.col("content_type")), ("Content-Length", F.octet_length("content").cast("string")),
    ]
    headers = F.map_filter(F.map_from_arrays(F.array(*[F.lit(k) for k, _ in fields]), F.array(*[v for _, v in fields])), lambda _, v: v.isNotNull())
    return rows.select("record_id", "warc_type", "refers_to", headers.alias("headers"), "content")


def write_warc(records: DataFrame, path: str) -> None:
    """Writes records as gzip-compressed WARC files, one per partition."""
    head = F.array_join(F.transform(F.map_entries("headers"), lambda e: F.concat(e["key"], F.lit(": "), e["value"], F.lit("\r\n"))), "")
    records.select(F.concat(F.lit("WARC/1.0\r\n"), head, F.lit("\r\n"), F.col("content"))).write.text(path, compression="gzip", lineSep="\r\n\r\n")
