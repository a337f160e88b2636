"""Column-level feature functions: each maps Columns to a Column, JVM-side."""
