"""Jobs that combine news and price data."""
