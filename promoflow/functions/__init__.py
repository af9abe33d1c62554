"""Column expressions: text, numbers, dates, similarity, classification and naming rules."""
