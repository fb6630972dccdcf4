"""Preparation of training text at corpus scale: duplicates, contamination, licences, filters, packing, archives."""
