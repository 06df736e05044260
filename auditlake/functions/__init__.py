"""Column expressions shared by the operators (no DataFrame plumbing here)."""
