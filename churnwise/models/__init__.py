"""Churn models: splitting, encoding, training, evaluation and scoring (pyspark.ml)."""
