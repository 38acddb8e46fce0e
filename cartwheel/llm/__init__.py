"""Preparing text, vector and web-page tables for language-model training."""
