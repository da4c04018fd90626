"""Column expressions that use only Spark built-ins and support both batch and streaming."""
