"""quillstat: author-popularity analytics for a fan-fiction catalogue, on Spark.

The library turns saved catalogue pages into typed tables of works, texts and
tags, builds per-author features (popularity, posting cadence, story length,
top tags), describes them with quantiles, histograms, correlations and
distribution fits, computes word statistics, and trains text classifiers and
popularity models whose predictions can be explored over what-if grids.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation (or a Spark
ML estimator) so Catalyst can prune columns, push filters into the Parquet scan
and fuse aggregates; only bounded statistics or model parameters ever reach the
Spark driver.
"""

__version__ = "0.1.0"
