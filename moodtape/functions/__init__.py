"""Column expressions: arithmetic, statistics, sentiment labels and report formatting."""
