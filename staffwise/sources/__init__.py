"""Readers for the landed feeds, the message topic and the lexicon, and the table stores."""

from staffwise.sources.feeds import (
    FEED_CSV_SCHEMAS, FEEDS, landed_before, landed_from, read_table, read_word_list)
from staffwise.sources.topic import PAYLOAD_SCHEMA, distinct_records, parse_records

__all__ = ["FEEDS", "FEED_CSV_SCHEMAS", "PAYLOAD_SCHEMA", "distinct_records", "landed_before",
           "landed_from", "parse_records", "read_table", "read_word_list"]
