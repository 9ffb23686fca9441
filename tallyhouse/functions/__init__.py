"""Column expressions for money, dates, numbers, text and log lines, implemented without UDFs."""
