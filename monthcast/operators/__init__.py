"""Forecast pipeline steps, implemented as DataFrame transformations.

They operate on a *daily table*: a ``day_date`` column, dimensions that identify a series, and additive measures.
The *anchor* is the table's latest day.

Most accept ``by``, the grouping columns that identify independent inputs within one DataFrame. Each input has its
own anchor, so thousands of feeds or replayed runs are processed in a single Spark job instead of one job each.
"""
