"""DataFrame-to-DataFrame operators: column handling, summaries, split
profiles, sampling, running totals, prediction-log metrics and score curves."""
