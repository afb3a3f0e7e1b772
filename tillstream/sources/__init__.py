"""Readers, parsers and writers for tables, text feeds and message topics."""
