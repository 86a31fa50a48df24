"""Sources and sinks: the landing zone, the partitioned table, shared scratch space."""
