"""urbanpulse: Spark jobs for city, transport and web-log data.

The library is a set of plain functions from DataFrames to DataFrames
(``urbanpulse.operators``), column-expression builders
(``urbanpulse.functions``), readers and writers (``urbanpulse.sources``),
whole jobs that read named tables from a folder (``urbanpulse.plans``) and
bronze-layer ingestion built on Structured Streaming
(``urbanpulse.streaming``).
"""

__version__ = "0.1.0"
