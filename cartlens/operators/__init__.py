"""Generic DataFrame operators with no e-commerce domain logic."""
