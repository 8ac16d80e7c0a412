"""Data quality: declarative checks, profiling, reconciliation and duplicate customer detection."""
