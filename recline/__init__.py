"""recline: record-linkage profiling and implicit-feedback music recommendation on Spark.

``recline.plans`` holds whole jobs over a folder of tables, ``recline.operators``
the DataFrame-level building blocks they compose, ``recline.streaming`` the
continuous versions, and ``recline.sources`` / ``recline.functions`` the readers,
sinks and column expressions underneath.
"""

__version__ = "0.1.0"
