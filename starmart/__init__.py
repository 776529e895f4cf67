"""starmart: Spark jobs that turn raw hospital readmission extracts into a checked star schema.

The package is layered:

* ``starmart.functions``  - column expressions (null tokens, strict parsing, exact rounding, text rendering)
* ``starmart.operators``  - generic ``DataFrame -> DataFrame`` operators (latest row per key, quality rules,
  table constraints, profiling, runs and versions)
* ``starmart.sources``    - table readers, CSV text round trips, file-by-file raw landing, small file-system helpers
* ``starmart.plans``      - the readmissions jobs: cleaning, warehouse building, release merging, views,
  audits, checks, publishing, export and the full refresh
* ``starmart.streaming``  - Structured Streaming versions of landing, merging and running counts
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
