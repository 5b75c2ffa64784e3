"""Domain-agnostic DataFrame operators that handle skew without concentrating a hot key in one task."""
