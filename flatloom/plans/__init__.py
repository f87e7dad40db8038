"""DataFrame-level plans of the flattening jobs and reports."""
