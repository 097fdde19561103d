"""Column expressions: lenient casts, calendar helpers, JSON body decoding."""
