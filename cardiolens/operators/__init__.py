"""Row operators: cleaning and typing, dense ids, filters and selections, quality checks."""
