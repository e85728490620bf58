"""Predictions and other statistical models of purchases and producers."""
