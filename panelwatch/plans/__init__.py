"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Most jobs have an accompanying ``.sql`` file with an equivalent reference
query; see :mod:`panelwatch.plans.definitions`.
"""
