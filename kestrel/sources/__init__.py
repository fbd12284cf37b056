"""Readers and writers: tables, stage tables, key sets, the lake, extracts, delimited
text and its audit, JDBC and key-value publishing."""
