"""Data mining on purchase history: market basket analysis, recommendations and customer churn."""
