"""Column expressions: exchange rules, arithmetic, vectors and the trading calendar."""
