"""Column expressions: metric formulas, rounding, labels and text cleaning."""
