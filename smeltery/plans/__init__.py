"""Table definitions and load pipelines for each warehouse layer."""
