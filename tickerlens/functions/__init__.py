"""Column expressions shared by the jobs: predicates, parsers and sort keys."""
