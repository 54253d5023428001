"""DataFrame-to-DataFrame operators: normalisation, merge, metrics, reports."""
