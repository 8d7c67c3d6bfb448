"""Model fitting, search, evaluation and persistence on Spark.

Estimators are ``pyspark.ml`` stages: MLlib where it has the model, and
small custom estimators elsewhere whose fitting passes are distributed
aggregates (Gram matrices, per-class moments, per-partition updates).
"""
