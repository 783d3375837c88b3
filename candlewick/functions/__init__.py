"""Column expressions: clocks and sessions, feed numbers, RSI arithmetic."""
