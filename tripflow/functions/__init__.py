"""Column expressions: value parsing and per-trip arithmetic, all JVM built-ins."""
