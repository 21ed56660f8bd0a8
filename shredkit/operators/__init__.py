"""DataFrame-in, DataFrame-out operators: shredding, decoding, records and profiles."""
