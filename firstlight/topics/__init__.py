"""Partitioned topics: publishing, consuming, consumer offsets and audits."""
