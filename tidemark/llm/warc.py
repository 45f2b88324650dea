"""Derive metadata and plain-text records from archived web responses."""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIDDEN = "script|style|noscript|template|head"
_OPEN = re.compile(rf"<!--|<({_HIDDEN})\b", re.I)
_CLOSE = re.compile(rf"-->|</({_HIDDEN})\s*+>", re.I)
_BLOCK = "p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|blockquote|pre|hr|main|aside|dd|dt|dl|form"
#: A tag up to its end outside quotes, with a first group if it starts or ends a block; or, with the second group, only the start of one that never ends so.
_TAG = re.compile(rf"<(?:/?({_BLOCK})\b|[a-z/!?])(?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+>|(<[a-z/!?])", re.I)
_PLAIN_TAG = re.compile(rf"<(?:/?({_BLOCK})\b|[a-z/!?])[^>]*+>", re.I)
_TITLE = re.compile(r"<title\b[^<>]*+>(.*?)</title\s*+>", re.S | re.I)
_TITLE_END = re.compile(r"</title\s*+>", re.I)


def _shown(page: str) -> str:
    """The page without comments and elements that are never shown; one that never ends stays."""
    ends: dict[str, list[tuple[int, int]]] = {}
    for m in _CLOSE.finditer(page):
        ends.setdefault((m[1] or "").lower(), []).append(m.span())
    parts, last = [], 0
    for m in _OPEN.finditer(page):
        closing = ends.get((m[1] or "").lower(), [])
        at = bisect_left(closing, (m.end(),))
        if m.start() >= last and at < len(closing):
            parts += [page[last : m.start()], " "]
            last = closing[at][1]
    return "".join([*parts, page[last:]])


def page_text(page: str) -> str:
    """The visible text of a page: a line for each block, without scripts, styles, comments and tags.

    Each step reads the page once, also if comments, elements, tags or quotes never end.  From the first
    tag on whose quotes never close, tags end at their first ">".
    """
    page = _shown(page.replace("\n", " "))
    parts, last = [], 0
    for m in _TAG.finditer(page):
        if m[2]:
            break
        parts += [page[last : m.start()], "\n" if m[1] else ""]
        last = m.end()
    whole = max(page.rfind(">") + 1, last)
    parts += [_PLAIN_TAG.sub(lambda m: "\n" if m[1] else "", page[last:whole]), page[whole:]]
    lines = (" ".join(line.split()) for line in html.unescape("".join(parts)).split("\n"))
    return "\n".join(line for line in lines if line)


def page_title(page: str) -> str | None:
    """The first title that ends."""
    end = max((m.end() for m in _TITLE_END.finditer(page)), default=0)
    title = _TITLE.search(page, 0, end)
    return html.unescape(title[1]).strip() if title else None


def _convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [p or "" for p in batch.column("payload").to_pylist()]
        titles = [page_title(p) for p in pages]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([page_text(p) for p in pages]), pa.array(titles, pa.string())],
                                         [*batch.schema.names, "text", "title"])


def _record_id(source: Column, kind: str) -> Column:
    """A fixed identifier for the record of this kind that is derived from ``source``."""
    h = F.md5(F.concat(source, F.lit(f" {kind}")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-8$4-$5"), F.lit(">"))


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field without a value is left out, and line breaks inside a value become spaces."""
    return F.concat_ws("", *[F.concat(F.lit(f"{n}: "), F.regexp_replace(v.cast("string"), r"[\r\n]+\s*", " "), F.lit("\r\n")) for n, v in fields])


def _digest(block: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(block, 256))


def derive(responses: DataFrame) -> DataFrame:
    """Two records for each response: its metadata and its plain text, both referring to it.

    ``responses`` has record_id, target_uri, date (text), http_headers and payload (HTML as text), and may have payload_digest, the digest that the
    response carries; without one it is worked out.  Other columns are ignored.
    Returns record_id, type (metadata or conversion), refers_to, target_uri, date, content_type, block,
    block_digest, source_digest (of the payload) and record, the whole record as a WARC 1.1 file holds it.
    The metadata block keeps the response's header lines.  Null payloads count as empty; rows without a record_id
    are left out, as nothing can refer to them.  Identifiers depend on the response's alone, so a rerun gives the same records.
    """
    names = ("record_id", "target_uri", "date", "http_headers", "payload", "payload_digest")
    columns = [F.col(c) if c in responses.columns or c != "payload_digest" else F.lit(None) for c in names]
    rows = responses.select(*[v.cast("string").alias(c) for c, v in zip(names, columns)]).where("record_id IS NOT NULL")
    rows = rows.mapInArrow(_convert, ", ".join(f"{c} string" for c in (*names, "text", "title")))
    rows = rows.withColumn("source_digest", F.coalesce("payload_digest", _digest(F.coalesce("payload", F.lit(""))))).drop("payload", "payload_digest")
    described = F.concat(
        _lines(("title", F.col("title")), ("payload-digest", F.col("source_digest")), ("text-digest", _digest(F.col("text"))), ("text-bytes", F.octet_length("text"))),
        F.coalesce(F.regexp_replace(F.rtrim("http_headers", F.lit(" \t\r\n")), r"(?m)^(?=[^\r\n])", "http-header: "), F.lit("")), F.lit("\r\n"))
    kinds = [F.struct(_record_id(F.col("record_id"), kind).alias("record_id"), F.lit(kind).alias("type"), F.lit(form).alias("content_type"), block.alias("block"))
             for kind, form, block in (("metadata", "application/warc-fields", described), ("conversion", "text/plain; charset=utf-8", F.col("text")))]
    rows = rows.select(F.col("record_id").alias("refers_to"), "target_uri", "date", "source_digest", F.explode(F.array(*kinds)).alias("new"))
    rows = rows.select("new.*", "refers_to", "target_uri", "date", "source_digest").withColumn("block_digest", _digest(F.col("block")))
    head = _lines(
        ("WARC-Type", F.col("type")), ("WARC-Record-ID", F.col("record_id")), ("WARC-Refers-To", F.col("refers_to")), ("WARC-Target-URI", F.col("target_uri")),
        ("WARC-Date", F.col("date")), ("WARC-Block-Digest", F.col("block_digest")), ("Content-Type", F.col("content_type")), ("Content-Length", F.octet_length("block")))
    record = F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n"), F.col("block"), F.lit("\r\n\r\n"))
    return rows.select("record_id", "type", "refers_to", "target_uri", "date", "content_type", "block", "block_digest", "source_digest", record.alias("record"))
