"""Customer segmentation, retention analysis and targeted offers."""
