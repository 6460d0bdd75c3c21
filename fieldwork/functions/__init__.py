"""Column expressions: time parsing, text splitting and planar geometry."""
