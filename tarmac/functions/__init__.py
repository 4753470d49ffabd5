"""Built-in Column expressions used by the jobs."""
