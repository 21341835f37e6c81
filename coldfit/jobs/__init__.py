"""Batch jobs that turn raw input into published results. Run them with ``python -m coldfit``."""
