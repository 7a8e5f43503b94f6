"""Data quality reports covering raw feed issues, the results of cleaning, and remaining violations."""
