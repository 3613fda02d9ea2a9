"""Models for store price levels, price imputation and product department classification."""
