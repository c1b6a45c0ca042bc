"""Domain-agnostic distributed operators. All handle data skew, so a hot key never overloads a single task."""
