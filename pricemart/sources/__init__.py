"""Typed readers of the landed feeds, catalog CSV files and provider payloads."""
