"""Table-level access control and PII masking."""
