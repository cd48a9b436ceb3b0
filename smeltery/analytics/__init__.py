"""Warehouse analytics: reports, record linkage and machine learning models."""
