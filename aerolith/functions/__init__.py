"""Column expressions: tokenisers, fixed-width decoding, JSON payloads, number formats."""
