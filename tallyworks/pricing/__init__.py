"""Pricing analytics for crawled product listings: discounts, distributions, tiers and outliers."""
