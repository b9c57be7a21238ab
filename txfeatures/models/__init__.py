"""Models that are trained on the features."""
