"""panelwash: panel exploration and sales-record cleaning as Spark DataFrame jobs.

The package is organised by role:

* ``functions``  -- Column expressions (safe ratios, exact rounding, case-insensitive
  predicates, delimiter fields, text-to-number and text-to-date parsing).
* ``sources``    -- table schemas, table reading and publishing, CSV loads and the
  reassembly of raw uploaded lines into typed records.
* ``operators``  -- reusable DataFrame -> DataFrame transforms (latest row per key,
  filling from sibling rows, duplicate detection, table rewrites, connected
  components, exact medians, keyed upserts).
* ``plans``      -- the analyses and cleaning jobs built from those pieces.
* ``streaming``  -- Structured Streaming versions of the ingest and panel jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
