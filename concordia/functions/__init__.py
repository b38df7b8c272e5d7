"""Column expressions shared by the operators: text rules, rendering, parsing."""
