"""Readers that transform each store's landing data into staging rows."""
