"""DataFrame -> DataFrame operators of the taxi-tip workload."""
