"""sylva: decision-tree learning on large tables with PySpark.

The package turns raw tables and text files into labelled feature rows,
trains classification and regression trees with ``pyspark.ml``, scores new
rows in bulk or as a stream, and reports metrics and learned rules as
DataFrames.  Every function takes and returns DataFrames; the caller owns
the ``SparkSession``.

Subpackages:

* ``sources``   – readers with declared schemas and line parsers
* ``functions`` – column expressions (hash buckets, number checks, encoders)
* ``operators`` – table operators (missing values, dictionaries, splits,
  trees, metrics, sinks)
* ``plans``     – end-to-end jobs built from the operators
* ``streaming`` – Structured Streaming versions of the scoring and
  preparation jobs
"""

__version__ = "0.1.0"
