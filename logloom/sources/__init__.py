"""Readers and writers: input tables, raw log files and the day-partitioned store."""
