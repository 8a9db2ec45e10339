"""Reconcile sports television listings with a fixture database on Apache Spark.

    guide pages -> raw listings -> daily snapshots -> three-day delta -> links, counts, audit logs

``plans`` contains the batch jobs, ``streaming`` their incremental versions, and ``reports`` and ``models`` the
related analyses. They are built from ``functions``, ``operators`` and ``sources``.
"""

__version__ = "0.1.0"
