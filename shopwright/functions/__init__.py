"""Column functions and exact statistics built from Spark's own expressions."""
