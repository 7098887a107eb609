"""Detection of personally identifiable information (PII) and context terms that disclose it."""
