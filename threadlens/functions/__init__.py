"""Column-to-column expressions (text cleaning, tokenizing, tagging rules, time)."""
