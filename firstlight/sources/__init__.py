"""Sources and sinks: input datasets, Parquet tables, file systems and Kafka."""
