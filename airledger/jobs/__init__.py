"""Jobs run by a scheduler. Each takes storage paths and reads and writes the stores at those paths."""
