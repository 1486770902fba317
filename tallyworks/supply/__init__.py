"""Supply chain analytics: late deliveries, reorder risk and customer segmentation."""
