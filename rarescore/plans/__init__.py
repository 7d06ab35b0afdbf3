"""End-to-end scoring workflows composed from the operators."""
