"""Readers of the input tables, archive and spreadsheet decoding, and sinks."""
