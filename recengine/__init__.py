"""Batch product recommendation on Spark DataFrames.

The package reads rating feeds and a product category dimension, splits them
reproducibly, fits and evaluates matrix-factorisation models, recommends top-k
products per user (or users per product), enriches the results with category
and channel, and publishes them as catalog tables or per-category CSV folders.

Subpackages:

* ``functions`` - column expressions (line parsing, split hashing, dot products)
* ``sources``   - readers for the landed feeds, exports and saved models
* ``operators`` - splits, metrics, top-k, factor solving, ALS, classifier
* ``sinks``     - file and catalog writers
* ``plans``     - end-to-end jobs and the named queries over a table folder
* ``streaming`` - incremental ingestion of landed rating files
"""

__version__ = "0.1.0"
