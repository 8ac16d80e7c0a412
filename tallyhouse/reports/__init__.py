"""Sales dashboard metrics, computed from the cleaned sales lines and the dimensions.

Duplicate lines are always included, and lines without a customer, product or date are grouped under null, so
totals reconcile across reports.
"""
