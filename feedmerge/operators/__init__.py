"""DataFrame-to-DataFrame operators the film jobs are composed of."""
