"""featloom: entity feature engineering and model stacking on Spark DataFrames.

Event logs, profiles and item lists become per-entity feature tables (activity
statistics, top-k category counts, location spread, shared-device graph
features, token counts, TF-IDF, topics, embeddings), which then feed
cross-validated, stacked and blended classifiers built on ``pyspark.ml``.
"""

__version__ = "0.1.0"
