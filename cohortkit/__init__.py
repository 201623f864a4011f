"""cohortkit: entity-level (ID-cohort) sampling of large event tables on Spark.

Pick a reproducible fraction of the distinct IDs a source saw in a date
window, store the cohort as a dated snapshot, and extract every record of
those IDs for any day or window, from one source or all of them, into
partitioned Parquet. Each chosen entity's activity stays complete.

Subpackages: ``functions`` (column expressions: the hash draw, days, IDs),
``sources`` (readers and sinks), ``operators`` (DataFrame transforms),
``plans`` (jobs and standard runs) and ``streaming`` (the same work on
arriving files).
"""

__version__ = "0.1.0"
