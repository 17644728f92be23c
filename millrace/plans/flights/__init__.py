"""Flight reports, the current flights table, data quality checks, the route network and a delay model.

The feed has one row per ingested version of a flight. ``airlines`` and ``airports`` are lookup tables with one row
per ``iata_code``. They are joined without hints, after aggregation where possible, so Spark broadcasts them if
they fit under the broadcast threshold and falls back to a shuffle join otherwise.
"""
