"""Derivatives of crawled pages as WARC records: metadata, and the page as plain text.

Both records name the response that they derive from (WARC-Refers-To, target URI and date) and carry its payload
digest; the metadata record keeps its HTTP headers. Record ids follow from the response, so a rerun with the same
creation time writes the same.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gateflow.sources.io import table_path

RECORD = "record_type string, record_id string, refers_to string, target_uri string, content_type string, digest string, headers string, content string"
_hidden = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_block = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav"
                    r"|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>", re.I)
_tag = re.compile(r"</?[a-z!?][^>]*>", re.I)


def _without(tags: re.Pattern, by: str, page: str) -> str:
    """Put ``by`` in place of tags. None starts after the last ``>``, so unclosed ones cost no search to the end."""
    end = page.rfind(">") + 1
    return tags.sub(by, page[:end]) + page[end:]


def plain_text(page: str) -> str:
    """The visible text, with a line per block; comments, scripts and styles go, and entities are resolved."""
    page = _without(_tag, "", _without(_block, "\n", _hidden.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def derivatives(page: str | None, uri: str | None, date: str | None, record_id: str | None,
                headers: str | None, created: str) -> list[tuple]:
    """The metadata and conversion records of one response, dated ``created``.

    The id of a response without one follows from its content.
    """
    payload, uri = (page or "").encode(), uri or ""
    source = record_id or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {date or ""} {digest(payload)}')}>"
    text = plain_text(page or "")
    metadata = "".join(f"{k}: {v}\r\n" for k, v in (
        ("payload-digest", digest(payload)), ("payload-length", len(payload)), ("text-length", len(text.encode())))) + "".join(
        f"http-header: {line}\r\n" for line in (headers or "").splitlines() if line.strip())
    records = []
    for kind, content_type, content in (("metadata", "application/warc-fields", metadata), ("conversion", "text/plain", text)):
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"
        body = content.encode()
        fields = {"WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": source, "WARC-Target-URI": " ".join(uri.split()),
                  "WARC-Refers-To-Target-URI": " ".join(uri.split()), "WARC-Date": created, "WARC-Refers-To-Date": date,
                  "WARC-Source-Payload-Digest": digest(payload), "WARC-Block-Digest": digest(body),
                  "Content-Type": content_type, "Content-Length": len(body)}
        head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v not in (None, "")) + "\r\n"
        records.append((kind, own, source, uri, content_type, digest(body), head, content))
    return records


def build_derivatives(responses: DataFrame, id_col: str = "page_id", payload_col: str = "html", uri_col: str = "url",
                      date_col: str | None = None, record_id_col: str | None = None,
                      headers_col: str | None = None, created: dt.datetime | None = None) -> DataFrame:
    """Two records for each response, with its id: ``headers`` then ``content`` and two line ends are the WARC record.

    The records are dated ``created``, a time in UTC, or else the time of this call. The date (WARC format), record id
    and HTTP headers of a response are used where their columns are named and not null. A null payload counts as empty; a null URI is left out. Repeated rows give repeated records with equal ids.
    Other columns are not read.
    """
    stamp = (created or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    optional = [F.col(c).cast("string") if c else F.lit(None).cast("string") for c in (date_col, record_id_col, headers_col)]

    @pandas_udf(f"array<struct<{', '.join(x.replace(' ', ':') for x in RECORD.split(', '))}>>")
    def records(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        names = [x.split()[0] for x in RECORD.split(", ")]
        for columns in batches:
            yield pd.Series([[dict(zip(names, r)) for r in derivatives(*row, stamp)] for row in zip(*columns)], dtype=object)

    return responses.select(F.col(id_col), F.explode(records(payload_col, uri_col, *optional)).alias("r")).select(id_col, "r.*")


def page_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metadata and plain-text records of every crawled page."""
    return build_derivatives(spark.read.parquet(table_path(data_dir, "pages")))
