"""tablecraft: everyday warehouse jobs as Spark DataFrame plans.

Subpackages:

* ``functions`` -- ``Column -> Column`` helpers (cleaning, casting, time keys, JSON, money).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (dedup, joins, aggregates, windows,
  reshaping, set operations, data-quality checks).
* ``sources``   -- readers and writers (files, archives, databases, message logs, table mutations).
* ``streaming`` -- Structured Streaming ingestion jobs with checkpointed, idempotent sinks.
* ``plans``     -- complete jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.

``python -m tablecraft.run <module>.<job> <data_dir> <output>`` runs one job and writes its result as Parquet.
"""

__version__ = "0.1.0"
