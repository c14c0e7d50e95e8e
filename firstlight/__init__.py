"""App activity analytics on PySpark: from raw logs to daily active devices and their reports."""
