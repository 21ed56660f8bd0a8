"""Ready-made queries over the trademark export tables.

Each query is a function of ``(spark, data_dir)`` that reads the Parquet tables in
``data_dir`` (``tm_export``, ``tm_changes``, ``ncl_docs``, ``nice_classes``) and returns a
DataFrame; the modules group them by what they read.
"""
