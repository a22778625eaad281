"""Column expressions: they read, sum, label and smooth values and never run a job."""
