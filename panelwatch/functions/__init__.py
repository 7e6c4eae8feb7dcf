"""Column expressions for text, numbers, dates, CSV records, HTML pages and highlights."""
