"""Column expressions: address validation, account and outcome classification."""
