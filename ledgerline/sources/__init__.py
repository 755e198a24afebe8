"""Readers for the export drop folder, the lookup table and the returned worksheets."""
