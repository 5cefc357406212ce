"""Gold layer: dashboard tables and the job that builds all layers."""
