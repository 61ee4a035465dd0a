"""Jobs: functions of (spark, data_dir, ...) that read landed tables and return results.

``data_dir`` is a folder holding the landed tables as ``<name>.parquet``.
"""
