"""Offer-price analytics on Spark.

Hotel price snapshots record, per crawl run, the price of a stay under up to
four discount codes.  This package turns them into the tables an analyst
needs: enriched offers, the best discount per stay, popularity rankings,
scaled price profiles and their Ward clustering, classifier features,
models and evaluation curves, CSV ingest with quarantine, and streaming
versions of the incremental jobs.

Every operator is a function from DataFrame to DataFrame built from Spark's
DataFrame and ML APIs, so Catalyst plans, prunes and distributes the work.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
