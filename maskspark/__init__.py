"""maskspark: data masking and rule application as Spark jobs.

The library turns signed instruction messages, a keyed instruction store,
request logs, breaker events and source files into DataFrames, and applies
priority-ordered masking, blocking and header rules with the DataFrame API.

Sub-packages:

* ``sources``    reading tables and unpacking message feeds
* ``functions``  column expressions (mask strategies, casts, HMAC, patterns)
* ``operators``  relational building blocks (verify, rules, masking, breaker, ...)
* ``plans``      whole named jobs taking ``(spark, base_dir)``
* ``streaming``  Structured Streaming forms of the ingest and replay jobs
"""

__version__ = "0.1.0"
