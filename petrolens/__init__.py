"""petrolens: fuel-price and country-energy analytics on Apache Spark.

The package turns three raw sources -- daily price records from a price feed,
rows of a yearly energy workbook and a country code list -- into cleaned tables
(``petroleum_prices``, ``energy_metrics``, ``geogist``) and answers reporting
questions over them.  Every job is a lazy DataFrame plan: Catalyst prunes
columns, pushes filters into the Parquet scans and plans partial aggregation
before each shuffle.

Layout:

* ``functions``  -- column expressions (tolerant parsing, calendar, ratios)
* ``operators``  -- DataFrame -> DataFrame building blocks (keep-first,
  series windows, audits, graph labelling)
* ``sources``    -- table, CSV, workbook and feed readers
* ``sinks``      -- table publishing, clustered layouts, JDBC, merges
* ``plans``      -- the cleaning jobs and reports, each ``(spark, source_dir)``
* ``streaming``  -- Structured Streaming versions of the price jobs
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value into Python tasks, so the
    executors need not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
