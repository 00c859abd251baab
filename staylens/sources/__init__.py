"""Data I/O: explicit schemas, file formats, timestamped run snapshots and versioned tables."""
