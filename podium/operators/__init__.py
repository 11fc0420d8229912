"""DataFrame -> DataFrame operators: dedup, grouping, ranking, envelopes, change replay."""
