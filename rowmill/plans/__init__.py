"""Jobs that modify tables. Each one writes, reads back the result and reconciles the counts."""
