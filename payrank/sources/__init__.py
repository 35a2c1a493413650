"""Readers and writers: input tables, workbooks, text exports and published outputs."""
