"""hourglass: full-text search over hourly partitioned records, on Spark.

Records carry an epoch-millisecond ``timestamp`` and an hour key ``date``
(``yyyy-MM-dd-HH``, UTC).  They are tokenized and written as an *index*: two
ordinary Parquet tables partitioned by hour,

``<root>/docs/date=<hour>/``
    the stored records plus a ``tokens`` column (the analyzed text) and
    ``_key``, a 128-bit hash of the token list;
``<root>/postings/date=<hour>/``
    one row per (hour, token list, term) with the term's positions.

Searches are lazy DataFrames built from ``Column`` predicates
(:mod:`hourglass.functions.matching`) so Catalyst prunes hours, pushes term
filters into the Parquet scan and runs every match on the executors.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
