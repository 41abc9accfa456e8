"""DataFrame-to-DataFrame building blocks for cleaning, profiling and scoring."""
