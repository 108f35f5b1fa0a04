"""Column expressions shared by the operators. All are Spark built-ins, so they stay in
whole-stage code generation and never call Python per row."""
