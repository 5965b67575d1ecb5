"""tremora: seismic activity and social indicators on Spark.

Batch jobs attribute catalog earthquakes to countries from their free-text
place, aggregate them per country and year, reshape wide tourism tables,
extract demographic rates and join everything into one country-year table.
Structured Streaming jobs decode social posts from a message bus and count
them in 30-second windows, by keyword and by account.

Every job is a composition of DataFrame functions; I/O sits at the edges in
``tremora.sources`` and ``tremora.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
