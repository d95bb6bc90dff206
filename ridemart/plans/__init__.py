"""Warehouse models and the questions asked of them."""
