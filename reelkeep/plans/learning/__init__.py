"""Models that impute missing catalogue values, each evaluated on a holdout set."""
