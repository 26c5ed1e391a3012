"""Parallel reading and writing of web archives (WARC, ISO 28500) with one gzip member per record."""

from fitloom.llm.warc.bodies import body_text, is_html_page
from fitloom.llm.warc.lookup import fetch_records, index_records
from fitloom.llm.warc.reading import archived_pages, read_warc, resolve_revisits
from fitloom.llm.warc.writing import MIN_REVISIT_BYTES, write_warc

__all__ = [
    "MIN_REVISIT_BYTES",
    "archived_pages",
    "body_text",
    "fetch_records",
    "index_records",
    "is_html_page",
    "read_warc",
    "resolve_revisits",
    "write_warc",
]
