"""Spark pipelines that turn the raw tables of an online work marketplace into analysis-ready ones.

Layout:

* ``sources``   - reading raw tables by name and publishing results (overwrite, append).
* ``functions`` - column expressions with marketplace rules (strict id parsing, geo hashes, JSON terms).
* ``operators`` - domain-free DataFrame building blocks (best row per key, band joins, chain walks, sessions).
* ``plans``     - the pipelines themselves: pure functions from DataFrames to DataFrames.
* ``streaming`` - incremental and streaming variants that keep result tables current.
* ``jobs``      - ``(spark, root)`` entry points that read the raw tables under ``root`` and run one plan.
"""

__version__ = "0.1.0"
