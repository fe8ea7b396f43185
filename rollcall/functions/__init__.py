"""Column expressions: strict JSON field reads, locations, document keys, UTC time text."""
