"""Column expressions: exact money arithmetic, billing rules, date/time and text helpers."""
