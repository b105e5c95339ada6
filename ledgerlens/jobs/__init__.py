"""Entry points ``job(spark, data_dir) -> DataFrame`` over a folder of Parquet tables.

Each job reads the tables it needs from ``data_dir`` (``<name>.parquet``) and
runs one report or pipeline with its default parameters.  Jobs that publish
tables write them under a fresh folder of the session's work area.
"""
