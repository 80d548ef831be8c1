"""Retail purchase and coupon jobs."""
