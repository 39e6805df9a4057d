"""Storage on the cluster's shared file system: scratch directories and versioned tables."""
