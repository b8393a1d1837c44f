"""Column expressions: JSON encoding and decoding, payload text, validity."""
