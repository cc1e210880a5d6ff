"""Census train/test profiling jobs."""
