"""Models trained on the order history: segments, churn, spend, returns, demand and discounts."""
