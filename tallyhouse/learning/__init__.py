"""Models trained on the sales history. All are fitted on the full dataset using distributed aggregations."""
