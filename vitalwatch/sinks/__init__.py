"""Sinks: JSON Lines archives, bus messages, the alert log and the alert export."""
from vitalwatch.sinks.jsonl import append_jsonl, encode_messages, read_archive

__all__ = [
    "append_jsonl",
    "encode_messages",
    "read_archive",
]
