"""Column-level helpers: typing of feed text, metric formulas and geography."""
