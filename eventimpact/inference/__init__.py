"""Statistics and fitted models: correlations, regressions, ratings, resampling and sketches."""
