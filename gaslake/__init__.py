"""gaslake: daily market feeds on Spark.

Loads natural-gas reference prices and trade volumes from landed API
responses or delimited exports, keeps every load in append-only raw tables,
picks one version per gas day, joins both feeds into a daily mart and
reports over it.  Every job is a DataFrame plan; I/O happens only at the
edges (``sources``, ``plans`` and ``streaming``).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
