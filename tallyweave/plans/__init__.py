"""Batch jobs that read and write data directories and are safe to rerun after an interruption."""
