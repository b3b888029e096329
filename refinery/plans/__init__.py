"""Whole jobs and named queries over a dataset root."""
