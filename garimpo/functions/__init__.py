"""Row-level rules: each function takes column names and returns one built-in Spark expression."""
