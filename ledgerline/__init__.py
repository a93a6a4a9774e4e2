"""ledgerline: bank card and core-banking transaction processing on Apache Spark.

The package turns raw card messages and core-banking change records into typed
warehouse tables and daily reports, using DataFrames, Spark SQL and Structured
Streaming only.  Every transform is a ``DataFrame -> DataFrame`` function, so the
same code serves batch jobs, streaming micro-batches and tests.

Layout:

* ``sources``   - readers for tables, raw feeds, event files and snapshot pages
* ``functions`` - column expressions (JSON validation, stable ids, UTC time)
* ``operators`` - parsing, validation, change-data-capture, quality checks
* ``plans``     - the reports and analytic jobs built from the operators
* ``sinks``     - warehouse, report-partition, quarantine and JDBC writers
* ``streaming`` - the streaming forms of ingestion and live monitors
"""

__version__ = "0.1.0"
