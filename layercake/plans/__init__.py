"""The warehouse: silver and gold models, checks, audits, analytics and pipelines."""
