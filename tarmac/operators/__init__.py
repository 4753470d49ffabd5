"""DataFrame-in, DataFrame-out jobs: the star schema, audits and reports."""
