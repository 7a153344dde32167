"""Reports and analytics for the stock screen, implemented as DataFrame transformations.

Windows partitioned by ticker are only applied to data already aggregated by day, month or year,
which bounds the partition size. Windows over raw quotes use ``operators.ordered`` instead.
"""
