"""Whole questions over the catalogue, each a lazy DataFrame plan."""
