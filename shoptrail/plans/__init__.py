"""Analytics queries over the raw stores, each a DataFrame function plus a runner."""
