"""DataFrame operators: preparation, validation, change detection, tables and reviews."""
