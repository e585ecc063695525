"""lakestar: load and report on a star-schema sales warehouse with PySpark.

The library lands CSV extracts as all-text Parquet, stages and validates them,
maintains type-1 dimensions with stable surrogate keys, reloads facts so that a
replayed batch is harmless, publishes tables only after validation, keeps a run
log built from pipeline events, and answers reporting questions over the star.

Everything is expressed with DataFrame and Spark SQL operations so Catalyst and
adaptive execution choose the physical plan.
"""

__all__ = ["session"]
