"""Checks and analyses for controllers and auditors. Each returns its findings as a DataFrame."""
