"""Readers for delimited text, JSON, workbooks and JDBC databases."""
