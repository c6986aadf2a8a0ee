"""Column expressions shared by the operators: text, dates, weeks, numbers, display formats."""
