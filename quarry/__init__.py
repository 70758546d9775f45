"""quarry: batch and streaming analytics over inspection, bestseller, bar and
book-catalog data, written as Spark DataFrame jobs.

Layout:

* ``quarry.sources``   readers and writers (delimited lines, CSV rows with their
  line numbers, JSON documents, keyed JSON stores, XML catalogs and indexes,
  JDBC, tab-separated and plain-text sinks).
* ``quarry.functions`` column expressions shared by the jobs (tokenizers,
  validators, price parsing).
* ``quarry.operators`` reusable DataFrame operators that Spark has no single
  built-in for (null-aware NOT IN, ``>= ALL``, veto counts, latest-by-key,
  top-k per group, upserts, graph components, PageRank, sketches, learners).
* ``quarry.plans``     the end-to-end jobs, one module per subject area.
* ``quarry.streaming`` Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session"]
