"""Customer analytics for retail invoice data, written as Spark jobs.

The package turns raw invoice lines into clean lines, per-customer RFM and
behaviour features, named customer segments, churn models and scores, revenue
and retention KPIs, and narrative reports produced by a caller-supplied
language model.

Layout:

* ``sources``   - table readers, ZIP archive and spreadsheet decoding, sinks.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - end-to-end jobs that chain operators and write tables.
* ``streaming`` - Structured Streaming and incremental versions of the jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
