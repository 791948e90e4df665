"""Output sinks: partitioned file datasets and keyed tables updated by batch merges."""
