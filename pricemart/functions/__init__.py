"""Column expressions shared by the operators: exact rounding, calendar attributes, text rules."""
