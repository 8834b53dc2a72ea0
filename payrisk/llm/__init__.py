"""Operators that prepare large text, web-page and embedding tables for model training."""
