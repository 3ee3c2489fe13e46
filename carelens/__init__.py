"""carelens: Spark-native analytics for hospital admissions, medical payments and the
services that score them.

The package is organised by layer:

* ``functions`` -- ``Column`` builders (parsing, flags, scores); no actions.
* ``operators`` -- ``DataFrame -> DataFrame`` operators built from those columns.
* ``sources``   -- readers for the admissions export and tables, and the sinks.
* ``streaming`` -- Structured Streaming jobs (feed ingest, scoring, service metrics).
* ``plans``     -- named queries and jobs: ``(spark, tables_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
