"""Column expressions: binary decoding, text, time and name handling."""
