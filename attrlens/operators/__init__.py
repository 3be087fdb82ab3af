"""DataFrame transformations. These write only checkpoints; the jobs in `plans` persist the results."""
