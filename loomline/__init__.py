"""Shop-floor labour analytics on Spark.

The package turns the factory's message-bus change logs (one landing table per
entity, one JSON payload per message) into typed current-state tables, computes
the labour reports from them, and checks the results, using only DataFrame,
Spark SQL and Structured Streaming operations.

Subpackages:

* ``sources``   -- landing scans, current-state table storage, public views
* ``functions`` -- column expressions (payload fields, minutes, clock text, keys)
* ``operators`` -- reusable DataFrame transformations (latest-per-key, merge,
  interval union, sessions, connected components, data-quality checks)
* ``plans``     -- the jobs: loads, reports, checks, monitoring and analyses
* ``streaming`` -- Structured Streaming upserts and live boards
"""

__all__ = ["entities", "session"]
