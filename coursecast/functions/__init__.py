"""Column expressions shared by every job: bands, codes, flags, rounding and white space."""
