"""Column expressions built from Spark's built-in functions (JVM-side and
code-generated), plus the two entry points for caller-supplied Python code."""
