"""Jobs that read raw census extracts."""
