"""Models trained on results and orders."""
