"""Column expressions: time, calendar, dayparts, holidays and text helpers."""
