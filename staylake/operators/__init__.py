"""Domain-agnostic DataFrame operators that return exact results under key skew."""
