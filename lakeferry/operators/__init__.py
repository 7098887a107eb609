"""DataFrame transformations shared by the batch jobs and streaming services."""
