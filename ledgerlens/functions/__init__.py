"""Column expressions shared by the operators: time, text, ordering, numbers."""
