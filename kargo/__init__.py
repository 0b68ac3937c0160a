"""kargo: Spark jobs for commodity shipment uploads.

The package cleans uploaded shipment sheets, merges duplicate routes,
forecasts monthly commodity volume from stored rows, smooths numeric
columns and clusters routes with standardized k-means.  Every operator is a
``DataFrame -> DataFrame`` function built on Spark SQL expressions; the
``plans`` package wires them into end-to-end jobs over a folder of Parquet
tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
