"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

Jobs compose operators over the raw Parquet tables (``<root>/<name>.parquet``)
and return a DataFrame.  Jobs that publish tables write them under the shared
work folder (see ``safetyloom.session.work_root``) and return what they wrote.
"""
