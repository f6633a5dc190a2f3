"""DataFrame -> DataFrame building blocks of the workload."""
