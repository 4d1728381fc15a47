"""Column expressions: functions that take and return columns and never trigger a shuffle."""
