"""Runnable jobs: each binds operators to the tables of a warehouse folder.

Every job takes ``(spark, tables_dir)``, reads what it needs from
``<tables_dir>/<table>.parquet`` and returns a lazy DataFrame, or writes its
table and returns what it wrote.
"""
