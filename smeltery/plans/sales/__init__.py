"""Shop sales, from landed CSV files through bronze and silver to gold revenue."""
