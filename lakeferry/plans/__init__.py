"""End-to-end batch jobs that read, transform and deliver data, and record the outcomes."""
