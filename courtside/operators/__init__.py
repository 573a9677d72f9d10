"""DataFrame -> DataFrame steps of the match analytics pipelines."""
