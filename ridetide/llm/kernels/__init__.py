"""NumPy kernels that process one bounded block of rows. Spark shuffles and merges the data."""
