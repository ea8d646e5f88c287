"""Named jobs over a folder of source tables.

Each job takes a ``SparkSession`` and the folder that holds the input tables
as Parquet (``<name>.parquet``) and returns a DataFrame.  The jobs only wire
inputs to the operators in :mod:`sluice.operators`; the work is done there.
"""
