"""Derive metadata and plain-text records from archived web responses.

Each WARC response record yields a ``metadata`` record (title, links, source
headers and digests) and a ``conversion`` record (the page as plain text).
Both name the response they come from in ``WARC-Refers-To``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What follows a tag's name; a quoted value may hold a closing bracket.
REST = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
HIDDEN = re.compile(r"<(script|style|template|noscript)\b.*?</\1\s*>|<!--.*?-->", re.S | re.I)
BREAKS = re.compile(r"</?(?:p|div|li|ul|ol|h[1-6]|br|tr|table|article|section|nav|footer|header|title|blockquote)\b" + REST, re.I)
TAG = re.compile(r"<[a-zA-Z/!?]" + REST + r"|<[a-zA-Z/!?][^>]*>")
TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
LINK = re.compile(r"<a\s[^>]*?href\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Media types whose content can be turned into plain text.
TEXTUAL = re.compile(r"text/|application/(xhtml|xml|json|ld\+json|rss|atom)", re.I)
CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w-]+)", re.I)

FIELDS = {"warc_type": "string", "record_id": "string", "refers_to": "string", "target_uri": "string", "date": "string",
          "source_digest": "string", "block_digest": "string", "content": "string", "record": "string"}


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _headers(data: bytes) -> tuple[str, dict[str, str]]:
    """First line and fields; folded lines are joined, repeated fields listed."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", data).decode("utf-8", "replace").splitlines() or [""]
    fields: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            name = name.strip().lower()
            fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    return first, fields


def _body(data: bytes, fields: dict[str, str]) -> bytes:
    """The payload without transfer and content codings."""
    if "chunked" in fields.get("transfer-encoding", "").lower():
        parts, at = [], 0
        while (end := data.find(b"\r\n", at)) > 0:
            try:
                size = int(data[at:end].split(b";")[0], 16)
            except ValueError:
                break
            if not size:
                break
            parts.append(data[end + 2:end + 2 + size])
            at = end + 4 + size
        data = b"".join(parts) or data
    try:
        coding = fields.get("content-encoding", "").lower()
        return gzip.decompress(data) if "gzip" in coding else zlib.decompress(data) if "deflate" in coding else data
    except (OSError, EOFError, zlib.error):
        return data


def plain_text(page: str) -> str:
    """Visible text, one line per block."""
    text = html.unescape(TAG.sub("", BREAKS.sub("\n", HIDDEN.sub(" ", page))))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def _is_text(body: bytes, fields: dict[str, str]) -> bool:
    """Whether a payload is text: by its type, if it has one, and without
    codings that are not undone here or bytes that no text holds."""
    codings = set(re.findall(r"[\w-]+", fields.get("content-encoding", "").lower())) - {"gzip", "x-gzip", "deflate", "identity"}
    return not codings and b"\0" not in body and bool(TEXTUAL.match(fields.get("content-type") or "text/"))


def _written(kind: str, source: dict[str, str], content_type: str, content: str, payload: str) -> tuple:
    block = content.encode("utf-8", "replace")
    parent, uri, date = (source.get(k, "") for k in ("warc-record-id", "warc-target-uri", "warc-date"))
    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {parent}')}>"  # the same in every run
    head = {"WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": parent, "WARC-Target-URI": uri, "WARC-Date": date,
            "WARC-Block-Digest": digest(block), "Content-Type": content_type, "Content-Length": str(len(block))}
    record = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v) + "\r\n" + block.decode()
    return kind, own, parent, uri, date, payload, head["WARC-Block-Digest"], block.decode(), record


def derive(record: bytes | None) -> list[tuple]:
    """Metadata and conversion record of one response record, else nothing.

    Images and other payloads that are not text have a metadata record only."""
    if not record:
        return []
    head, _, rest = record.partition(b"\r\n\r\n")
    version, source = _headers(head)
    if not version.startswith("WARC/") or source.get("warc-type") != "response":
        return []
    length = source.get("content-length", "")
    block = rest[:int(length)] if length.isdigit() else rest
    http, _, payload = block.partition(b"\r\n\r\n")
    status, fields = _headers(http)
    body = _body(payload, fields)
    named = CHARSET.search(fields.get("content-type", "").encode()) or CHARSET.search(body[:2048])
    try:
        page = body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    source_digest = source.get("warc-payload-digest") or digest(payload)
    textual = _is_text(body, fields)
    page = page if textual else ""
    title = TITLE.search(page)
    facts = [("status", status), ("source-payload-digest", source_digest),
             ("source-block-digest", source.get("warc-block-digest") or digest(block)),
             *((f"http-{name}", value) for name, value in fields.items()),
             ("title", " ".join(html.unescape(title[1]).split()) if title else ""),
             *(("outlink", html.unescape("".join(x)).strip()) for x in LINK.findall(page))]
    listed = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in facts if v)
    metadata = _written("metadata", source, "application/warc-fields", listed, source_digest)
    return [metadata, _written("conversion", source, "text/plain; charset=utf-8", plain_text(page), source_digest)][:1 + textual]


def derived_records(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """Two rows for each response record: its metadata and its plain text, if it holds text.

    ``record`` holds the whole derived record without its closing blank lines;
    :func:`save_records` writes it to files.  Null values, other record types
    and bytes that are no WARC record yield no rows.
    """
    source = responses.select(F.col(record_col).cast("binary").alias("record"))

    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                rows = [row for record in batch.slice(start, 64).column(0) for row in derive(record.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], names=list(FIELDS))

    return source.mapInArrow(derived, ", ".join(f"{name} {kind}" for name, kind in FIELDS.items()))


def save_records(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files, one per partition."""
    records.select("record").write.option("lineSep", "\r\n\r\n").text(path, compression="gzip")
