"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

They run the library's jobs on the stored tables with the periods defined in ``standard``. Queries
that write output use a new scratch directory and return the data read back from it.
"""
