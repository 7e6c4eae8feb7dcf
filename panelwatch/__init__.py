"""Load and compare weekly stock snapshots on Spark, and highlight the changes.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``sources``
the readers and writers. ``plans`` and ``streaming`` compose them into runnable jobs.
"""

__version__ = "0.2.0"
