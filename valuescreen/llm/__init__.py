"""Text corpus and embedding preprocessing for language model training.

The text operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, they return one row per input row, with their results as additional columns.
An input column with the same name as a result column is overwritten; all others pass through.

Spark handles partitioning and shuffles, while NumPy processes bounded-size batches within each
task. Intermediate tables are written to the shared scratch directory, so losing an executor only
requires retrying its tasks.
"""
