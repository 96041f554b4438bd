"""Readers and writers: stored tables, ping records, the zone file, accident
feeds, workbook and CSV ingest, and the event sinks."""
