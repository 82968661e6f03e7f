"""Models learned from the credit graph."""
