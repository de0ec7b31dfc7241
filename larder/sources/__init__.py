"""Sources and sinks: the page store, the mirror tree, HTTP loading and record writers."""
