"""Column expressions shared by the jobs: calendar, text, numbers and bands."""
