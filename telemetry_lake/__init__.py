"""Vehicle-telemetry lake on Spark.

Five JSON feeds (vehicle, GPS, traffic camera, weather, emergency) arrive as keyed
messages. This package decodes them into typed records, lands them in checkpointed
Parquet tables, registers the tables for SQL, and answers questions about movement,
traffic, weather and incidents with DataFrame jobs that scale with the data.

Layout:

- ``feeds``: the feed registry (topics, fields, declared and landed types).
- ``functions``: column expressions (positions, geodesy, UTC time parts, record keys).
- ``sources``: message frames, landed tables and lake discovery.
- ``operators``: DataFrame-to-DataFrame operators (decode, joins, tracks, summaries).
- ``streaming``: Structured Streaming jobs (landing, continuous joins and counts).
- ``plans``: named jobs that read tables from a folder and return a result.
"""

from telemetry_lake.feeds import FEEDS, feed

__all__ = ["FEEDS", "feed"]
