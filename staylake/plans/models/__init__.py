"""Models trained on the silver tables, each reported with an evaluation metric."""
