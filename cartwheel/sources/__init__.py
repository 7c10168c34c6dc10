"""Readers and writers: the event log, stage tables, landed CSV lines and samples."""
