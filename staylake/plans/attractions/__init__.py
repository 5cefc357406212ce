"""Reports on attractions and how proximity to them affects listings."""
