"""Column expressions shared by readers, operators and jobs."""
