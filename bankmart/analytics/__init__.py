"""Analytics for accounts, customers, branches, channels, products and transaction amounts."""
