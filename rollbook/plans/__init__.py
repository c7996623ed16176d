"""DataFrame transformations that implement the jobs and reports."""
