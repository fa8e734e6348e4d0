"""Column expressions and the Arrow-to-NumPy conversions used by the vector functions."""
