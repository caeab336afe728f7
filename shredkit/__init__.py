"""shredkit: turn streams and archives of XML parcel-tracking messages into relational tables.

Every job is a DataFrame transform, so the same code runs in batch and inside
Structured Streaming micro-batches.  Table layouts are data (a column-to-path
catalog), not code.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
