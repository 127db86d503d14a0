"""Column expressions and JSON checks shared by the operators."""
