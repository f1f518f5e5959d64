"""DataFrame transformations for analyzing the raw feed, match archive and benchmark metrics."""
