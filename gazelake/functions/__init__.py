"""Column expressions: nothing in this package reads, shuffles or writes."""
