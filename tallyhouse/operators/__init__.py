"""Generic DataFrame operators with no sales-specific logic. All are robust to heavily skewed keys."""
