"""Readers and writers: declared input schemas, table I/O and published layouts."""
