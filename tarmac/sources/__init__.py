"""Reading source tables and publishing results."""
