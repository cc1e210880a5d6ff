"""Structured Streaming jobs: the prediction log and census extract files read
as streams, with progress kept in checkpoints so stops and restarts neither
lose nor double rows."""
