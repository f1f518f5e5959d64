"""Models trained on the archive and the benchmark summary."""
