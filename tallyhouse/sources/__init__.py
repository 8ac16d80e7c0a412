"""Data sources and storage: raw schemas, landing directories and warehouse tables."""
