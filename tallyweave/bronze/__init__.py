"""Bronze (raw) layer: business event posting, CSV drop validation and raw data audits."""
