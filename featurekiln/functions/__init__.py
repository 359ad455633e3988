"""Column expressions: pure, JVM-side building blocks of the operators."""
