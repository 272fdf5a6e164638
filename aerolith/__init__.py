"""Spark-native weather, station, text and audience data jobs.

Operators are plain ``DataFrame -> DataFrame`` functions; sources and sinks sit at
the edges; ``plans`` binds them into jobs that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
