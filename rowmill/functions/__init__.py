"""Column expressions for synthetic values, random text, timestamps and numeric helpers."""
