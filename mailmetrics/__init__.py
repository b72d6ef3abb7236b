"""Bulk-mail quality scorecards and account upkeep, expressed as Spark DataFrame plans.

The package turns the mail-quality feeds (piece totals, four error feeds and the
per-owner Move Update feed) into monthly scorecards for any number of mailing
locations at once, and keeps the account tables (companies, their mailer
accounts, incidents, documents, known-undocumented-mail reports) tidy with
set-based purges and path rewrites.

Layout:

* ``sources``    – declared schemas, table readers and the file writers.
* ``functions``  – column expressions: periods, exact decimal rounding, payment buckets.
* ``operators``  – DataFrame-to-DataFrame building blocks (scope, totals, counts,
                   owner ranking, reshaping, carry-forward, purge keys, sketches).
* ``plans``      – whole jobs: the two scorecards, refresh, backfill, purge, contacts,
                   reports and data-quality checks.
* ``streaming``  – Structured Streaming versions of the refresh queue and the feeds.
* ``jobs``       – one function per job taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
