"""spindle: batch and streaming analytics on Spark DataFrames.

The library covers three workloads and the operators they are built from:

* a student-housing export (rooms and students): ingest, validation,
  occupancy and age reports, JSON/XML export;
* a film-rental store: category, actor, revenue, city and hour reports,
  data-quality checks, upserts and streaming aggregates;
* a census extract: cleaning and demographic statistics.

Every public function takes and returns DataFrames (or Columns) and leaves the
physical plan to Catalyst. No table passes through the driver: only scalars
and small bounded summaries (a validation verdict, row counts, k-means
centres) are fetched to decide what to run next.
"""

__all__ = ["session"]
