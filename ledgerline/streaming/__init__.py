"""Structured Streaming jobs over the export drop folder and the returned worksheets."""
