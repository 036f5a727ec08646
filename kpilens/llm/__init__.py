"""Preparing text corpora for language-model training.

Each module holds one operator (DataFrame in, DataFrame out) and one job of
``(spark, dataset_root)`` that applies it to the stored ``documents`` table.
"""
