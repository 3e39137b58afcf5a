"""Writers: one file per document, per-store feed files, error log and status table."""
