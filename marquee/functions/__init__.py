"""Scalar column functions: null markers, strict number casts, list splitting and rendering."""
