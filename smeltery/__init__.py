"""Smeltery: refine CRM and ERP extracts through bronze and silver into a gold star schema."""

__version__ = "0.1.0"
