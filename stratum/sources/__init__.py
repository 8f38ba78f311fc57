"""Readers and writers for raw feeds and warehouse tables."""

from stratum.sources.feeds import (
    COMPANY_FIELDS,
    COMPANY_LINE_SCHEMA,
    POLICY_FIELDS,
    POLICY_FEED_SCHEMA,
    REVIEW_FIELDS,
    REVIEW_FEED_SCHEMA,
    Feeds,
    parse_company_lines,
)
from stratum.sources.files import (
    read_csv_feed,
    read_jsonl_feed,
    read_table,
    write_csv,
    write_jsonl,
    write_table,
    write_text_lines,
)

__all__ = [
    "COMPANY_FIELDS",
    "COMPANY_LINE_SCHEMA",
    "Feeds",
    "POLICY_FEED_SCHEMA",
    "POLICY_FIELDS",
    "REVIEW_FEED_SCHEMA",
    "REVIEW_FIELDS",
    "parse_company_lines",
    "read_csv_feed",
    "read_jsonl_feed",
    "read_table",
    "write_csv",
    "write_jsonl",
    "write_table",
    "write_text_lines",
]
