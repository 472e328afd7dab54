"""Column expressions: parsing, calendar keys, event conditions and the safety score."""
