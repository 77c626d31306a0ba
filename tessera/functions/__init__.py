"""Column expressions shared by the operators. All are built-in Spark SQL functions, so
they stay inside whole-stage code generation and never cross into Python."""
