"""Column expressions shared by sources and operators (all JVM-side)."""
