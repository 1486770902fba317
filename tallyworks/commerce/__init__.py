"""E-commerce analytics: revenue, delivery, retention, lifetime value and best-selling products."""
