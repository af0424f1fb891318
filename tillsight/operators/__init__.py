"""DataFrame-to-DataFrame operators: cleaning, metrics, ranking, scoring and reports."""
