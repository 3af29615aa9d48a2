"""Table definitions, written as DataFrame transformations."""
