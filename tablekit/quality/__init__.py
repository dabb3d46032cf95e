"""Data-quality rules: expectations, key/type/check/reference constraints."""
