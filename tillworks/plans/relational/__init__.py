"""The relational warehouse: flat tables of customers, products, stock, subscriptions and orders."""
