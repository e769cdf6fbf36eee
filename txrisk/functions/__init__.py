"""Column expressions: row features, hashing, finiteness and JSON codecs."""
