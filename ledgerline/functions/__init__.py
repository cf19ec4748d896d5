"""Column expressions: Oracle-form times, numeric text, measurement and JSON text."""
