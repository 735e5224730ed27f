"""Column expressions: value parsers, text helpers, weather categories and weighted aggregates."""
