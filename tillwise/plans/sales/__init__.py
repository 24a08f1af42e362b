"""Revenue over time and by product, category, country and order."""
