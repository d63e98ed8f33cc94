"""Readers for the engine's inputs, batch and streaming."""

from starboard.sources.events import read_event_stream, read_events, read_posts, read_table
from starboard.sources.text import read_text, read_text_stream
from starboard.sources.csv import read_review_csv
from starboard.sources.dictionary import read_dictionary

__all__ = [
    "read_dictionary",
    "read_event_stream",
    "read_events",
    "read_posts",
    "read_review_csv",
    "read_table",
    "read_text",
    "read_text_stream",
]
