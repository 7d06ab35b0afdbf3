"""rarescore: prepare wide numeric customer tables and score a rare outcome on Spark.

The package is organised by role:

* ``sources``   -- reading the exports with declared schemas and writing scores.
* ``functions`` -- column expressions (log amount, sentinel repair, zero counts,
  keyed Poisson draws, distances to a codebook).
* ``operators`` -- DataFrame-to-DataFrame building blocks (deduplication,
  quarantine, feature selection, scaling, sampling, learned features, models,
  evaluation, profiling).
* ``plans``     -- the end-to-end scoring workflows built from the operators.
* ``streaming`` -- the same preparation applied to rows arriving as a stream.
* ``jobs``      -- one callable per report or workflow, taking
  ``(spark, data_dir)`` where ``data_dir`` holds one Parquet file per table.
"""

from rarescore.spec import ExportSpec

__all__ = ["ExportSpec"]
