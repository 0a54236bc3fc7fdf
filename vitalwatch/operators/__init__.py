"""DataFrame-to-DataFrame operators: rules, grading, profile, reports, windows, text, outliers."""
