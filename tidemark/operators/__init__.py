"""DataFrame -> DataFrame operators: windows, running totals, sketches, previews, change-feed transforms and replicas."""
