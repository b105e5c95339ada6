"""ledgerlens: revenue-collection analytics on pseudonymised tax ledgers, on Spark.

The package turns raw taxpayer extracts (long ledgers, wide monthly workbooks,
balance sheets, a payment feed) into pseudonymised fact tables, audits them, and
computes the dashboard reports of accrued against paid tax by district, sector,
tax, regime and month.  Every operator takes and returns a Spark ``DataFrame``;
nothing is collected to the driver except results bounded by the query
(dimension row counts, a search page of 100 rows, a few audit findings).

Layout:

* ``functions``  column expressions (ratios, bands, labels, id formatting)
* ``operators``  reusable DataFrame transforms (numbering, id maps, audits)
* ``sources``    readers and writers (workbooks, CSV, dimension JSON, id maps)
* ``plans``      report and pipeline compositions over DataFrames
* ``streaming``  Structured Streaming jobs over the payment feed
* ``jobs``       entry points ``job(spark, data_dir)`` reading the Parquet tables
"""

__version__ = "0.1.0"
