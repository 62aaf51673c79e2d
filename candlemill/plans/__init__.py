"""Predefined queries. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

The queries apply the library's operators and jobs to the tables of
:class:`candlemill.sources.feeds.MarketData`, using the dates in :mod:`candlemill.plans.setting`.
All writes go to a new scratch folder. Where a query can be expressed in SQL, ``sql/<name>.sql``
provides an independent reference implementation.
"""
