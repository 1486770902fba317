"""Marketplace and operations analytics on Apache Spark.

The analyses live in five domain packages (``restaurants``, ``pricing``, ``supply``, ``players``,
``commerce``) and ``profiling``. They are built on ``functions`` (column expressions),
``operators`` (DataFrame transforms), ``sources`` (file I/O), ``plans`` (report orchestration)
and ``streaming`` (tables updated incrementally as files arrive).
"""

__version__ = "0.1.0"
