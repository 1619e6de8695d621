"""DataFrame-to-DataFrame operators: records, merges, preparation, statistics."""
