"""Column expressions shared by the operators: text measures, grade bands, JSON replies."""
