"""Column expressions: message layouts and their validation, and epoch-millisecond window arithmetic."""
