"""Retail feeds for orders and daily targets, and their business rules."""
