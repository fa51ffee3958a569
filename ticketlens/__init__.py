"""Service-desk analytics on Spark DataFrames.

Subpackages:

* ``sources``   - declared table schemas, readers and writers (Parquet, CSV, views).
* ``functions`` - column expressions shared by the jobs (durations, text rules,
  calendar arithmetic, hashing and encryption helpers).
* ``operators`` - generic DataFrame operators that need more than one built-in:
  skew-safe ranking, ordered string aggregation, tree expansion, keyed updates.
* ``plans``     - the jobs themselves; each takes a SparkSession and the folder
  holding the tables and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the jobs that must keep a
  result current while rows arrive.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
