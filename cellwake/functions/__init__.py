"""Column expressions and binary formats shared by the operators."""
