"""Column-level building blocks. Every function here returns a native Spark ``Column``."""
