"""Readers and writers: tables, ratings CSV, request topic, message sinks,
model directories and versioned recommendation tables."""

from reelrank.sources.messages import read_keyed_messages, write_keyed_messages
from reelrank.sources.model_store import FactorModel, load_model, save_model
from reelrank.sources.ratings_csv import scan_ratings_csv, write_ratings_csv
from reelrank.sources.rec_table import publish_table, read_published_table
from reelrank.sources.requests import read_request_stream, read_request_table
from reelrank.sources.tables import read_table

__all__ = [
    "FactorModel",
    "load_model",
    "publish_table",
    "read_keyed_messages",
    "read_published_table",
    "read_request_table",
    "read_table",
    "save_model",
    "scan_ratings_csv",
    "write_keyed_messages",
    "write_ratings_csv",
]
