"""DataFrame operators for sampling, model fitting, scoring and evaluation."""
