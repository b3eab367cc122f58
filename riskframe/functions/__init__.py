"""Column expressions shared by the operators: parsing, features, hashing and scoring."""
