"""Column expressions: minute grid, instants and wall clocks, report text."""
