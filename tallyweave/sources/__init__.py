"""Data I/O: explicit schemas, file formats and fault-tolerant writes."""
