"""Readers: tables with declared schemas, text files, and line parsers."""
