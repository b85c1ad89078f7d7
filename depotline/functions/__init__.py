"""Column expressions shared by the jobs: date parsing, exact rounding, labels."""
