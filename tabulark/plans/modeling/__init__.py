"""Feature preparation, model fitting, comparison and tuning jobs on the
census tables."""
