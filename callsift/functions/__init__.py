"""Column functions: call times, JSON-typed fields, exact rates and seeded draws."""
