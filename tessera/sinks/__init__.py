"""Writers for the plain-text layouts of the jobs: matrices, key/value lines, clusters and alerts."""
