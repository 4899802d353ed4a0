"""Column expressions for the rules of cricket, match dates and rates."""
