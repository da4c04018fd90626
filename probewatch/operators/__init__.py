"""DataFrame transformations for quality rules, reports and diagnostics."""
