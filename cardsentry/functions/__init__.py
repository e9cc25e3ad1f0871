"""Column expressions shared by the operators: wire time, geometry, JSON."""
