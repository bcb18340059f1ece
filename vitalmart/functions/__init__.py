"""Column expressions shared by the operators (time parsing, JSON typing, units, keys)."""
