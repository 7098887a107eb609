"""Long-running Structured Streaming services. All of them resume from checkpoints on restart."""
