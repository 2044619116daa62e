"""Column expressions and column-level DataFrame steps (no shuffles)."""
