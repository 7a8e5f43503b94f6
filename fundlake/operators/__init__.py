"""Domain-agnostic table operators that take DataFrames and column names and return DataFrames.

Each assumes that keys may be heavily skewed, and documents how it handles skew or what bounds its group sizes.
"""
