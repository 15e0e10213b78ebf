"""flowlane: Spark jobs for labelled network-flow tables.

The package prepares raw flow exports for a binary normal/attack classifier
and evaluates classifiers on them, entirely as Spark DataFrame work:

* ``sources``   -- reading and writing tables (Parquet, CSV, object stores,
  model bundles) and the small catalogs that describe them.
* ``functions`` -- column expressions: safe numeric and label conversion,
  finiteness tests, classification metric formulas.
* ``operators`` -- DataFrame-to-DataFrame steps: cleaning, profiling,
  sampling and splitting, feature scaling and PCA, network scoring and
  training, metrics, training-history analysis.
* ``plans``     -- named jobs that read a folder of tables and run the
  operators end to end (one function per report or table).
* ``streaming`` -- Structured Streaming versions of cleaning, scoring and
  label counting.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
