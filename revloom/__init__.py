"""Analytics for wiki revision histories on Apache Spark.

``sources`` reads dumps and manages table storage, ``functions`` provides column expressions, and
``operators``, ``graph`` and ``models`` provide DataFrame transformations. ``plans`` and
``streaming`` compose them into batch and streaming jobs; ``queries`` runs them on a data directory.
"""

__version__ = "0.1.0"
