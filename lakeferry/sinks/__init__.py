"""Output sinks: HTTP endpoints, payload files and tables written in micro-batches."""
