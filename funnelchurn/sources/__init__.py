"""Readers and writers: explicit-schema table scans, CSV, workbooks, versioned snapshots."""
