"""Import and export jobs for the shop database."""
