"""DataFrame-to-DataFrame transformations.

When an operator takes `by`, those columns are added to every grouping key, so a single job can evaluate
many funnels or experiments with the same results as running each separately.

Most operators are lazy. Those that reuse an intermediate result checkpoint it eagerly, to the
directory set by `spark.checkpoint.dir`.
"""
