"""Column-level and frame-level helpers shared by the operators."""
