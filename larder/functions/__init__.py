"""Column-level building blocks: URL and text expressions, and the page tree helper."""
