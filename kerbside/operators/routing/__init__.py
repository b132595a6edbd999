"""Route planning, plus metrics and audits for existing plans."""
