"""tickframe: PySpark analytics for price ticks and other keyed time series.

The package is a set of plain functions from DataFrame to DataFrame, grouped as

* ``tickframe.functions``  column expressions (time parsing and formatting, JSON
  document fields);
* ``tickframe.sources``    declared schemas, readers, loaders and table writers;
* ``tickframe.operators``  batch operators: moving averages and other series
  windows, aggregations, data-quality checks, change-feed folding and the
  synthetic-market generator;
* ``tickframe.streaming``  Structured Streaming jobs over the change feed and
  tick files;
* ``tickframe.plans``      end-to-end jobs that read a folder of tables and
  return one DataFrame each.
"""

__version__ = "0.1.0"
