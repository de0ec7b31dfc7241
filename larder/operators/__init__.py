"""DataFrame-to-DataFrame operators: links, frontier, extraction and metrics."""
