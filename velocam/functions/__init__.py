"""Column expressions shared by the operators: parsing, typing, packing."""
