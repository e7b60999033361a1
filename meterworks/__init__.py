"""meterworks: smart-plug and sensor telemetry processing on Spark.

The package turns raw telemetry (plug CSV lines, message-log records, HTTP
request bodies, timing CSV files) into stored documents and energy reports,
using DataFrame and Structured Streaming operators only.

Layout:
    functions/  column expressions (number parsing, JSON values, UTF-8 text)
    sources/    readers and writers (tables, plug CSV, run logs, store, message log)
    operators/  DataFrame -> DataFrame operators (energy, documents, ranking, ...)
    plans/      jobs that read named tables and compose operators
    streaming/  continuous versions of the ingest and aggregate jobs
"""

__version__ = "0.1.0"
