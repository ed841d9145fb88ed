"""Warehouse models: staging views, order totals, the order fact table and marts."""
