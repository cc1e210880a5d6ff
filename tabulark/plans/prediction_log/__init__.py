"""Jobs over the prediction log and the registry of scoring runs."""
