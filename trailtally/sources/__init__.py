"""Schema definitions, readers, raw feed parsing and table storage for job output."""
