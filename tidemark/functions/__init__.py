"""Column expressions for identifiers, times, types and watermarks, using only Spark built-ins."""
