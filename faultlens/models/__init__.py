"""Statistical models: lifetime distributions, classifiers, clustering and station effects."""
