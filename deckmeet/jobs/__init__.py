"""Batch jobs that read from and write to storage paths, invoked by the CLI."""
