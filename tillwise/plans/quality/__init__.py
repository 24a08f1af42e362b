"""Detect and remove rows that violate the shop's table constraints."""
