"""hirescope: job-market analytics on Spark.

Job postings arrive as JSON responses (one array per request) or as JSON Lines
backfill exports. hirescope lands them in an append-only raw history, keeps
the latest version of every posting, and builds daily, weekly and monthly
hiring trends, company and industry profiles, skill demand and data checks.

Every operator is a ``DataFrame -> DataFrame`` function made of Spark's own
expressions, so one code path runs on a laptop and on a cluster.

Layout:

* ``hirescope.sources``   readers of the raw tables and feeds, sinks
* ``hirescope.functions`` column expressions: casts, JSON field access, text cleaning
* ``hirescope.operators`` staging, marts, search, checks, history, skills, graph, learning
* ``hirescope.plans``     end-to-end jobs over a folder of tables
* ``hirescope.streaming`` incremental ingest and running reports over backfill files
"""

__version__ = "0.1.0"
