"""DataFrame building blocks of the scoring workflows."""
