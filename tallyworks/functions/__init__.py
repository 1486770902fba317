"""Column expressions shared by the analyses. All of them support Spark code generation."""
